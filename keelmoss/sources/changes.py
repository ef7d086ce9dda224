"""Tables stored as change logs, so that a correction writes only the affected rows.

A *change* is a row with a signed count, ``n_change``: the number of copies inserted or, if negative, retracted. Summing
the counts of identical rows reconstructs the table. The log is append-only, so consumers can read it incrementally.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelmoss.schemas import DATE, LONG, struct_of
from keelmoss.sources.small_loads import merge_small_loads, paths_to_merge
from keelmoss.sources.tables import Table, TableSpec, Tags, partition_of

N_CHANGE_COLUMN = "n_change"

# Change metadata: the batch ID and, in a dated log, the change date. Neither is part of the row's data.
BATCH, CHANGE_DATE = "batch", "change_date"

# History is partitioned by this column, so a batch can prune the months it does not need.
MONTH_COLUMN = "month"

# Number of recent batches a running stream leaves uncompacted, so consumers can lag this far and still catch up.
FOLLOWED_BATCHES = 32

_FOLDED_THROUGH = "folded_through"
_COUNTED_THROUGH = "counted_through"
_COPIES_PER_CHUNK = 4096


def net(changes: DataFrame) -> DataFrame:
    """Sum ``n_change`` per distinct row and drop rows that net to zero. Nulls compare as equal."""
    group_columns = [name for name in changes.columns if name != N_CHANGE_COLUMN]
    return (
        changes.groupBy(*group_columns)
        .agg(F.sum(N_CHANGE_COLUMN).alias(N_CHANGE_COLUMN))
        .filter(F.col(N_CHANGE_COLUMN) != 0)
    )


def invert_changes(changes: DataFrame) -> DataFrame:
    """Negate ``n_change`` to produce changes that undo the input."""
    return changes.withColumn(N_CHANGE_COLUMN, -F.col(N_CHANGE_COLUMN))


def compute_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the minimal set of changes that transforms ``before_df`` into ``after_df``."""
    return net(
        after_df.withColumn(N_CHANGE_COLUMN, F.lit(1)).unionByName(
            before_df.withColumn(N_CHANGE_COLUMN, F.lit(-1))
        )
    )


def replay_changes(changes: DataFrame) -> DataFrame:
    """Reconstruct a table from its changes, repeating each row according to its positive net count."""
    chunk_offsets = F.sequence(
        F.lit(0), F.col(N_CHANGE_COLUMN) - 1, F.lit(_COPIES_PER_CHUNK)
    )
    copy_indices = F.sequence(
        F.lit(1),
        F.least(F.col(N_CHANGE_COLUMN) - F.col("_copy"), F.lit(_COPIES_PER_CHUNK)),
    )
    net_inserts_df = net(changes.drop(BATCH, CHANGE_DATE)).filter(
        F.col(N_CHANGE_COLUMN) > 0
    )
    return (
        net_inserts_df.withColumn("_copy", F.explode(chunk_offsets))
        .withColumn("_copy", F.explode(copy_indices))
        .drop(N_CHANGE_COLUMN, "_copy")
    )


def change_log_spec(name: str, schema: StructType) -> TableSpec:
    """Build the table spec for a change log. The log is dated if ``schema`` includes ``change_date``."""
    return TableSpec(
        name,
        struct_of(schema, **{N_CHANGE_COLUMN: LONG, BATCH: LONG, MONTH_COLUMN: DATE}),
        (BATCH, MONTH_COLUMN),
    )


def is_change_log(schema: StructType) -> bool:
    """Return whether the schema contains the change log metadata columns."""
    return {N_CHANGE_COLUMN, BATCH, MONTH_COLUMN} <= set(schema.names)


def count_table_spec(name: str, schema: StructType) -> TableSpec:
    """Build the table spec for a log's row counts, grouped by ``schema``'s columns; see :meth:`ChangeLog.count_into`."""
    return TableSpec(name, struct_of(schema, **{N_CHANGE_COLUMN: LONG}))


def _parse_batch_id(path: str) -> int:
    return int(partition_of(path)[0])


class ChangeLog:
    """A change log backed by a table defined with :func:`change_log_spec`."""

    def __init__(self, table: Table) -> None:
        self.table = table

    def record(
        self, changes: DataFrame, batch_id: int, tags: Tags | None = None
    ) -> None:
        """Append a batch of changes, partitioned by ``month``. Existing entries are not read or rewritten."""
        self.table.append(changes.withColumn(BATCH, F.lit(batch_id)), tags)

    def changes(
        self, month_filter: Callable[[str | None], bool] = lambda month: True
    ) -> DataFrame:
        """Read all changes, or only the month partitions that match ``month_filter``."""
        return self.table.read(only=lambda batch, month: month_filter(month))

    def changes_after(self, batch_id: int) -> DataFrame:
        """Read the changes after ``batch_id``, the consumer's last applied batch. Pass -1 to read from the start.

        Raises:
            ValueError: If that batch has since been compacted together with later batches.
        """
        paths = self._paths_after(batch_id)
        if paths is None:
            raise ValueError(
                f"the changes after batch {batch_id} were compacted; start again from -1"
            )
        return self.table.read_paths(paths)

    def count_into(self, count_table: Table) -> None:
        """Incrementally update a :func:`count_table_spec` table by appending the net changes of unprocessed batches.

        Applying :func:`net` to that table then gives the log's row count per group. The last batch ID is committed
        with the data, so no batch is counted twice and the log's writer can keep running. If the required batches
        were compacted together with ones already counted, the counts are rebuilt in full.
        """
        paths = self._paths_after(count_table.tags().get(_COUNTED_THROUGH, -1))
        write = count_table.append
        if paths is None:
            paths = self.table.paths()
            write = count_table.replace
        elif not paths:
            return
        changes = net(self.table.read_paths(paths).select(*count_table.schema.names))
        write(changes, {_COUNTED_THROUGH: max(map(_parse_batch_id, paths), default=-1)})
        merge_small_loads(count_table, net)

    def rows(self, as_of: date | None = None) -> DataFrame:
        """Return the current snapshot or, for a dated log, the snapshot at the end of the ``as_of`` date."""
        changes = (
            self.changes()
            if as_of is None
            else self.changes().filter(F.col(CHANGE_DATE) <= as_of)
        )
        return replay_changes(changes.drop(MONTH_COLUMN))

    def compact(self) -> None:
        """Compact all but the latest batch into one, dropping net-zero changes. Dated logs keep their daily history."""
        batch_ids = {int(batch_id) for batch_id, _ in self.table.partitions()}
        if len(batch_ids) > 1:
            latest_batch_id = max(batch_ids)
            compacted_batch_id = F.greatest(BATCH, F.lit(latest_batch_id - 1))
            self.table.compact(
                lambda changes: net(changes.withColumn(BATCH, compacted_batch_id)),
                {_FOLDED_THROUGH: latest_batch_id - 1},
            )

    def fold_small_batches(self, latest_batch_id: int) -> None:
        """Compact small batches into one when too many accumulate, excluding the latest ``FOLLOWED_BATCHES``."""
        eligible_paths = [
            path
            for path in self.table.paths()
            if _parse_batch_id(path) <= latest_batch_id - FOLLOWED_BATCHES
        ]
        if paths := paths_to_merge(self.table, eligible_paths):
            compacted_batch_id = max(map(_parse_batch_id, paths))
            tags = {_FOLDED_THROUGH: max(compacted_batch_id, self._folded_through())}
            self.table.compact(
                lambda changes: net(
                    changes.withColumn(BATCH, F.lit(compacted_batch_id))
                ),
                tags,
                only=paths,
            )

    def _folded_through(self) -> int:
        return self.table.tags().get(_FOLDED_THROUGH, -1)

    def _paths_after(self, batch_id: int) -> list[str] | None:
        """Return the paths of batches after ``batch_id``, or ``None`` if it was compacted with later batches.

        Paths are listed before the check so that a concurrent compaction is detected.
        """
        paths = [
            path for path in self.table.paths() if _parse_batch_id(path) > batch_id
        ]
        return None if 0 <= batch_id < self._folded_through() else paths
