"""Full compaction of streaming tables. Streams compact only small loads, so large ones retain superseded rows."""

from keelmoss.sources.changes import ChangeLog, is_change_log, net
from keelmoss.sources.tables import Table
from keelmoss.sources.warehouse import Warehouse
from keelmoss.streaming import events, traffic, visits, voyages

_COMPACTORS = {
    events.EVENT_VERSIONS.name: events.newest_versions,
    voyages.VOYAGE_TALLIES.name: voyages.add_up_tallies,
    voyages.IDLE_TALLIES.name: voyages.add_up_tallies,
    traffic.ROUTE_LENGTHS.name: net,
    traffic.ROUTE_VESSELS.name: net,
}


def compact(warehouse: Warehouse, table_name: str) -> Table:
    """Compact a table into one load of well-sized files, dropping obsolete rows. Stop its stream first."""
    table = warehouse.table(table_name).as_stored()
    if is_change_log(table.stored_schema()):
        ChangeLog(table).compact()
    else:
        table.compact(
            visits.month_edges
            if table_name.endswith(visits.EDGES_SUFFIX)
            else _COMPACTORS.get(table_name)
        )
    return table
