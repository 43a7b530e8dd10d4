"""Decode JSON delay messages and keep a running mean delay per destination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def decode_messages(envelopes: DataFrame) -> DataFrame:
    """``(partition, offset, value, dest, arr_delay)`` from raw envelopes; see :func:`with_payload`."""
    return with_payload(envelopes).select("partition", "offset", "value", "dest", "arr_delay")


def with_payload(envelopes: DataFrame) -> DataFrame:
    """The envelopes with ``value``, the payload, as UTF-8 text, and its fields ``dest`` and ``arr_delay``.

    ``dest`` is kept only when it is a
    JSON string and ``arr_delay`` only when it is a JSON number that a double
    can hold; either is NULL otherwise, without affecting the other. Malformed
    JSON, text behind the object included, gives NULL for both.
    """
    # A JSON parser stops at the end of the first value. So the payload is the first of two elements,
    # and the second one, a digest that no payload can hold, must still be read behind it.
    text = F.col("value").cast("string")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(', "'), F.md5("value"), F.lit('"]')))
    opened = envelopes.withColumns({"value": text, "_digest": F.md5("value"), "_json": wrapped})
    alone = "size(try_variant_get(_json, '$', 'array<variant>')) = 2 AND try_variant_get(_json, '$[1]', 'string') = _digest"
    kind = "schema_of_variant(try_variant_get(_json, '$[0].{0}', 'variant'))"
    number = "try_variant_get(_json, '$[0].arr_delay', 'double')"
    dest = f"CASE WHEN {alone} AND {kind.format('dest')} = 'STRING' THEN try_variant_get(_json, '$[0].dest', 'string') END"
    delay = (
        f"CASE WHEN {alone} AND {kind.format('arr_delay')} RLIKE '^(BIGINT|DECIMAL|DOUBLE|FLOAT)' "
        f"AND abs({number}) < double('Infinity') THEN {number} END"
    )
    return opened.withColumns({"dest": F.expr(dest), "arr_delay": F.expr(delay)}).drop("_digest", "_json")


def mean_positive_delay(df: DataFrame) -> DataFrame:
    """``(dest, retraso_medio)``: mean ``arr_delay`` over late arrivals, highest first.

    The same function serves batch tables and streams. Destinations with only
    zero or negative delays are absent; a NULL destination is a group of its own.
    """
    return (
        df.where(F.col("arr_delay") > 0)
        .groupBy("dest")
        .agg(F.avg("arr_delay").alias("retraso_medio"))
        .orderBy(F.col("retraso_medio").desc(), F.col("dest").asc_nulls_first())
    )


def start_live_mean_delay(
    decoded: DataFrame, query_name: str, checkpoint_path: str, available_now: bool = False
) -> StreamingQuery:
    """Keep :func:`mean_positive_delay` current in memory table ``query_name``.

    Complete mode re-emits the whole sorted result after every trigger, and
    the state holds one sum and count per destination (never evicted), which
    suits a bounded key set such as airports. For unbounded keys, write the
    update stream into a keyed snapshot instead and sort on read.
    """
    writer = (
        mean_positive_delay(decoded)
        .writeStream.outputMode("complete")
        .format("memory")
        .queryName(query_name)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
