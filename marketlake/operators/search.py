"""Search the instrument table for symbols and decode replies from the remote search service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.strict_json import parse_strict
from marketlake.plans.joins import fan_out_join, filter_by_keys, lookup_join

# Tags that highlight a match in the service's replies, in the order they are stripped.
HIGHLIGHT_TAGS = ("</em>", "<em>")
HIT_FIELDS = ("symbol", "description", "type", "exchange", "currency_code")

# Indexed n-gram sizes. Each query uses the largest size that does not exceed its length.
NGRAM_SIZES = (1, 2, 3, 4, 5, 8, 12)

_ANY_EXCHANGE = ""
_CHUNK_LENGTH = 32


def symbol_search(searches: DataFrame, instruments: DataFrame) -> DataFrame:
    """Find instruments whose short name or description contains the search text, ignoring case.

    An inverted n-gram index over instrument names avoids a cross join. Each distinct search term
    looks up only its rarest n-gram, and the candidates are verified with a full substring match.
    A match must contain every n-gram of the term, so there are no false negatives.
    """
    queries = searches.filter(F.col("text") != "").select(
        "search_id",
        F.lower("text").alias("needle"),
        F.coalesce("exchange", F.lit(_ANY_EXCHANGE)).alias("scope"),
    )
    search_documents = instruments.select(
        "symbol",
        "exchange",
        "description",
        "type",
        F.array(F.lower("short_name"), F.lower("description")).alias("names"),
    )
    scopes = F.array_distinct(F.array(F.lit(_ANY_EXCHANGE), "exchange"))
    matches = (
        _find_candidate_pairs(queries.select("needle").distinct(), search_documents)
        .join(search_documents, "symbol")
        .filter(F.exists("names", lambda name: name.contains(F.col("needle"))))
        .withColumn("scope", F.explode(scopes))
    )
    return fan_out_join(queries, matches, ["needle", "scope"], "search_id").select(
        "search_id", "symbol", "exchange", "description", "type"
    )


def _find_candidate_pairs(
    search_terms: DataFrame, search_documents: DataFrame
) -> DataFrame:
    """Pair each search term (``needle``) with every ``symbol`` indexed under its rarest n-gram."""
    sizes = F.lit(list(NGRAM_SIZES))
    max_size = F.array_max(F.filter(sizes, lambda size: size <= F.length("needle")))
    query_ngrams = _explode_ngram_hashes(
        search_terms, "needle", F.col("needle"), F.array(max_size)
    )
    ngram_index = _explode_ngram_hashes(
        search_documents, "symbol", F.concat_ws(" ", "names"), sizes
    )
    postings = filter_by_keys(ngram_index, query_ngrams, "fragment").distinct()
    # An n-gram missing from the index ranks as the rarest, so its search term gets no candidates.
    rarest_ngrams = (
        lookup_join(
            query_ngrams, postings.groupBy("fragment").count(), "fragment", "left"
        )
        .groupBy("needle")
        .agg(F.min(F.struct("count", "fragment")).fragment.alias("fragment"))
    )
    return rarest_ngrams.join(postings, "fragment").drop("fragment")


def _explode_ngram_hashes(
    df: DataFrame, key: str, text: Column, sizes: Column
) -> DataFrame:
    """Return ``key`` and a ``fragment`` hash for each n-gram of ``text`` at the given sizes."""
    # Substring cost grows with the offset, so split the text into overlapping chunks first.
    chunk_pattern = (
        f"(?s)(?=(.{{1,{_CHUNK_LENGTH + NGRAM_SIZES[-1] - 1}}})).{{1,{_CHUNK_LENGTH}}}"
    )
    last_start = F.least(F.length("piece") - F.col("width") + 1, F.lit(_CHUNK_LENGTH))
    return (
        df.withColumn(
            "piece", F.explode(F.regexp_extract_all(text, F.lit(chunk_pattern)))
        )
        .select(key, "piece", F.explode(sizes).alias("width"))
        .filter(last_start >= 1)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select(key, F.xxhash64(F.substr("piece", "start", "width")).alias("fragment"))
    )


def decode_replies(searches: DataFrame) -> DataFrame:
    """Parse ``body`` into ``hits``, an array of JSON strings, and add an ``answered`` flag.

    ``hits`` is null unless the entire body is a valid JSON array of objects.
    """
    body = F.col("body")
    for tag in HIGHLIGHT_TAGS:
        body = F.replace(body, F.lit(tag))
    parsed_hits = F.get(parse_strict(F.col("body"), "array<struct<symbol: string>>"), 0)
    json_hits = F.when(
        F.forall(parsed_hits, F.isnotnull), parse_strict(F.col("body"), "array<string>")
    )
    return searches.withColumn("body", body).select(
        "search_id",
        "searched_at",
        F.isnotnull("body").alias("answered"),
        F.explode_outer(json_hits).alias("hits"),
    )


def explode_hits(replies: DataFrame, field_type: str) -> DataFrame:
    """Explode hits into rows of ``hit_pos``, the raw ``hit`` and ``fields`` of the given type."""
    schema = ", ".join(f"{name} {field_type}" for name in HIT_FIELDS)
    return (
        replies.select("*", F.posexplode("hits").alias("hit_pos", "hit"))
        .withColumn("fields", F.explode(F.array(F.from_json("hit", schema))))
        .drop("hits")
    )


def extract_search_hits(replies: DataFrame) -> DataFrame:
    """Return one row per hit in the decoded replies, with non-string fields as JSON text."""
    return explode_hits(replies, "string").select(
        "search_id", "hit_pos", "fields.*", "hit"
    )


def search_decode(searches: DataFrame) -> DataFrame:
    """Decode stored replies into one row per hit, stripping highlight tags."""
    return extract_search_hits(decode_replies(searches))


def unreadable_replies(replies: DataFrame) -> DataFrame:
    """Return replies without a valid hit list; ``reason`` is ``no_reply`` or ``unreadable``."""
    reason = F.when(F.col("answered"), "unreadable").otherwise("no_reply")
    return replies.filter(F.isnull("hits")).select("search_id", reason.alias("reason"))
