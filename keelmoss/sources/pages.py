"""Parse saved JSON response pages from the vessel-tracking service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from keelmoss.schemas import BOOLEAN, LONG, TEXT, struct_of

HTTP_OK = 200

# Page rejection reasons.
FAILED = "failed_request"
UNREADABLE = "unreadable_body"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _repartition_across_cores(pages: DataFrame) -> DataFrame:
    """Repartition non-streaming input to at least one partition per core.

    JSON compresses so well that a download that takes minutes to parse can fit in a single file split.
    """
    num_cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.isStreaming or pages.rdd.getNumPartitions() >= num_cores:
        return pages
    return pages.repartition(num_cores, "page_id")


def decode_pages(pages: DataFrame, entry_schema: StructType) -> DataFrame:
    """Parse page bodies, adding ``problem``, ``total`` and ``entries``. Only invalid pages keep their ``body``.

    ``problem`` is null for a valid page: HTTP status 200 and a body that is exactly one complete JSON object.
    Invalid pages have null ``total`` and ``entries``, even if the body was partially parsed. Values of
    the wrong type are read as null.
    """
    # Spark stops parsing after the first JSON value. Wrapping the body in an object with a final
    # sentinel field makes trailing content an error too, without needing a second parse.
    page_schema = struct_of(total=LONG, entries=ArrayType(entry_schema))
    wrapper_schema = struct_of(
        bodies=ArrayType(page_schema), closed=BOOLEAN, corrupt=TEXT
    )
    wrapped_body = F.concat(F.lit('{"bodies":['), "body", F.lit('],"closed":true}'))
    is_http_ok = F.col("http_status") == HTTP_OK
    parsed = F.when(
        is_http_ok, F.from_json(wrapped_body, wrapper_schema, _STRICT_JSON_OPTIONS)
    )

    # The generator blocks predicate pushdown, which would otherwise duplicate the JSON parse in each filter.
    decoded_df = _repartition_across_cores(pages).select("*", F.inline(F.array(parsed)))
    page = F.get("bodies", 0)
    # The parser also flags type mismatches as corrupt, so check the syntax separately for flagged records only.
    is_well_formed = F.isnull("corrupt") | F.json_object_keys(wrapped_body).isNotNull()
    is_valid = F.col("readable")
    return (
        decoded_df.withColumn(
            "readable",
            F.col("closed")
            & (F.size("bodies") == 1)
            & page.isNotNull()
            & is_well_formed,
        )
        .withColumns(
            {
                "body": F.when(is_valid, None).otherwise(F.col("body")),
                "problem": F.when(~is_http_ok, FAILED)
                .when(is_valid, None)
                .otherwise(UNREADABLE),
                "total": F.when(is_valid, page["total"]),
                "entries": F.when(is_valid, page["entries"]),
            }
        )
        .drop("readable", *wrapper_schema.names)
    )


def explode_page_entries(
    pages: DataFrame, entry_schema: StructType, with_bad_pages: bool = False
) -> DataFrame:
    """Explode valid pages into one row per entry, with the page columns, ``entry_index`` and ``entry``.

    If ``with_bad_pages`` is true, each invalid page also produces one row, with its ``body``, its ``problem`` and
    a null entry. This lets a job route valid entries and invalid pages in a single pass over the JSON.
    """
    decoded_df = decode_pages(pages, entry_schema)
    exploded_df = decoded_df.select(
        "*", F.posexplode_outer("entries").alias("entry_index", "entry")
    ).drop("total", "entries")
    is_entry = F.col("entry_index").isNotNull()
    if with_bad_pages:
        return exploded_df.filter(is_entry | F.col("problem").isNotNull())
    return exploded_df.filter(is_entry).drop("body", "problem")
