"""Archive records that only say "not modified", completed from the earlier response they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Headers that a "not modified" answer may replace in the stored response.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "vary")
#: Captures of one address are searched in blocks of this many seconds, so that an address with very many is spread over tasks.
BLOCK_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, ``www.``, default port, fragment or trailing slash; query arguments sorted."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^(?i)https?://(www\\.)?", "")
    head, query = F.split_part(bare, F.lit("?"), F.lit(1)), F.regexp_extract(bare, "\\?(.*)$", 1)
    host = F.regexp_replace(F.lower(F.regexp_extract(head, "^[^/]*", 0)), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(head, "/.*$", 0), "/+$", "")
    sorted_query = F.array_join(F.array_sort(F.split(query, "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), sorted_query)).otherwise(""))


def resolved_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit record, with the latest earlier full response of the same address.

    ``records`` has record_id, url, fetched_at (timestamp), kind ("response" or "revisit"), headers (map, names in lower
    case) and body. The result has record_id, address, response_id, status, headers and body.

    status is "resolved" if a validator agrees: the etag if both records have one, else last-modified. It is
    "changed" if the validator differs, "unchecked" if there is none to compare and "missing" without an earlier response; such rows have
    no body and keep their own headers. Resolved rows have the response's headers, with the permitted ones replaced.

    Responses at the very time of the revisit do not count as earlier; of several at one time the greatest record_id
    counts. Revisits without url or time are "missing". Repeated records give repeated rows, and other columns are ignored.
    """
    known = records.select("record_id", canonical_url(F.col("url")).alias("address"), "fetched_at", "kind", "headers", "body")
    blocked = known.select("record_id", "address", "fetched_at", "kind", F.floor(F.unix_seconds("fetched_at") / BLOCK_SECONDS).alias("block"))
    response = F.when(F.col("kind") == "response", F.struct("fetched_at", "record_id"))
    # The latest response of earlier blocks, from one row per address and block ...
    blocks = blocked.where("address IS NOT NULL AND block IS NOT NULL").groupBy("address", "block").agg(F.max(response).alias("latest"))
    before = Window.partitionBy("address").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("address", "block", F.max("latest").over(before).alias("carried"))
    # ... and within the block, up to but not at the revisit's own time.
    within = Window.partitionBy("address", "block").orderBy(F.unix_micros("fetched_at")).rangeBetween(Window.unboundedPreceding, -1)
    found = (
        blocked.withColumn("near", F.max(response).over(within)).where("kind = 'revisit'")
        .join(carried, ["address", "block"], "left")
        .select("record_id", F.coalesce("near", "carried")["record_id"].alias("response_id")).distinct()
    )
    responses = known.where("kind = 'response'").select(
        F.col("record_id").alias("response_id"), F.col("headers").alias("old"), F.col("body").alias("old_body")
    ).dropDuplicates(["response_id"])
    joined = (
        known.where("kind = 'revisit'").select("record_id", "address", F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("new"))
        .join(found, "record_id", "left").join(responses, "response_id", "left")
    )
    value = lambda side, name: F.try_element_at(F.col(side), F.lit(name))
    same = lambda name: value("old", name) == value("new", name)
    status = (
        F.when(F.col("response_id").isNull(), "missing")
        .when(F.coalesce(same("etag"), same("last-modified")), "resolved")
        .when(F.coalesce(same("etag"), same("last-modified")).isNull(), "unchecked").otherwise("changed")
    )
    allowed = F.map_filter("new", lambda name, _: name.isin(*PERMITTED))
    merged = F.map_concat(F.map_filter("old", lambda name, _: ~F.array_contains(F.map_keys(allowed), name)), allowed)
    done = F.col("status") == "resolved"
    return joined.withColumn("status", status).select(
        "record_id", "address", "response_id", "status", F.when(done, merged).otherwise(F.col("new")).alias("headers"), F.when(done, F.col("old_body")).alias("body")
    )
