"""Finding benchmark passages in training text by winnowing (Schleimer et al., 2003).

Of the k-gram hashes within each window of words only the least is kept, and neighbouring windows
mostly keep the same one. Equal windows have the same least hash, so joining these few fingerprints
meets every window that a document shares with the benchmark. Each hit is then extended to the
windows that kept it, and those are compared word for word. Only built-in functions are used.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.errors import InvalidInput
from marketlake.llm.cluster import scratch, stored
from marketlake.llm.documents import filter_by_doc_keys, text_key
from marketlake.plans.bounds import broadcast_if_small
from marketlake.plans.joins import lookup_join

# ASCII letters and digits, and everything beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
NGRAM_WORDS = 5

# Windows become rows, where generated code is far faster than a loop over an array. Each row needs
# the hashes around it, so a text's hashes are first cut into stretches of this many windows.
_WINDOWS_PER_CHUNK = 256
_DOCUMENT_COLUMNS = ("doc_id", "text_key", "n_words")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Find every run of ``window`` words of a benchmark item (``item_id, text``) in each document.

    An item with fewer words must occur whole. Words are matches of :data:`WORD` with A to Z in
    lower case. ``gram`` is the length of the hashed phrases; it changes the cost, not the result.

    Returns ``doc_id``, ``text_key``, ``n_words``, ``n_hit`` (words within any such run), ``spans``
    (their stretches as word positions ``start`` and ``end``, from 0, the end excluded) and the
    sorted ``item_ids``. There is one row for each distinct id and text, null ids included. A null
    or wordless text or item matches nothing, an item with a null id hits but is not listed, and
    other columns are ignored.
    """
    if window < 1 or gram < 1:
        raise InvalidInput("a window and a k-gram need at least one word")
    texts = docs.select("doc_id", text_key().alias("text_key"), "text")
    with scratch(docs.sparkSession) as keep:
        windows = keep(_benchmark_windows(benchmark, window, gram))
        widths = sorted(
            width for (width,) in windows.select("width").distinct().collect()
        )
        fingerprints = _winnow(texts, widths or [window], gram)
        screened = stored(
            _match_fingerprints(
                fingerprints, keep(windows.select("fingerprint").distinct())
            )
        )
        found = stored(_verify_matches(texts, screened, windows, gram))

    same = [screened[name].eqNullSafe(found[name]) for name in ("doc_id", "text_key")]
    spans = F.coalesce("spans", F.array())
    n_hit = F.aggregate(
        spans, F.lit(0).cast("long"), lambda n, it: n + it["end"] - it["start"]
    )
    return screened.join(found, same, "left").select(
        screened["doc_id"],
        screened["text_key"],
        F.col("n_words").cast("long"),
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """The rows in which :func:`find_contamination` finds nothing, with all columns unchanged."""
    hit = find_contamination(docs, benchmark, window).filter("n_hit > 0")
    return filter_by_doc_keys(
        docs, stored(hit.select("doc_id", "text_key")), "left_anti"
    )


def _extract_words() -> Column:
    text = F.coalesce("text", F.lit(""))
    # On plain ASCII the two agree, and the first is many times faster.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0).alias("words")


def _window_starts(items: Column, width: Column | int) -> Column:
    """The positions, from 0, at which a run of ``width`` items fits."""
    last = F.size(items) - width
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array())


def _ngram_hashes(words: Column, gram: int) -> Column:
    """The hash of each run of ``gram`` words, or of all the words if they are fewer."""
    starts = _window_starts(words, F.least(F.size(words), F.lit(gram)))
    return F.transform(
        starts, lambda at: F.xxhash64(*(F.get(words, at + i) for i in range(gram)))
    )


def _benchmark_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Every window of every item: its ``phrase``, ``width`` and ``fingerprint``."""
    words = F.col("words")
    width = F.least(F.size("words"), F.lit(window))
    runs = F.transform(
        _window_starts(words, width), lambda at: F.slice(words, at + 1, width)
    )
    return (
        benchmark.select("item_id", _extract_words())
        .select("item_id", F.explode_outer(runs).alias("run"))
        .filter(F.size("run") > 0)
        .select(
            "item_id",
            F.array_join("run", " ").alias("phrase"),
            F.size("run").alias("width"),
            F.array_min(_ngram_hashes(F.col("run"), gram)).alias("fingerprint"),
        )
        .distinct()
    )


def _winnow(texts: DataFrame, widths: list[int], gram: int) -> DataFrame:
    """For each ``width``, every ``fingerprint`` with the ``start`` of the first window to keep it.

    Every document has a row that starts at 0, with a null fingerprint if it is too short for one.
    """
    lengths = {width: min(width, gram) for width in widths}
    grams = {f"grams_{n}": _ngram_hashes(F.col("words"), n) for n in lengths.values()}

    def stretches(width: int) -> Column:
        hashes = F.col(f"grams_{lengths[width]}")
        n = width - lengths[width] + 1
        last = F.greatest(F.size(hashes) - n, F.lit(0))
        return F.transform(
            F.sequence(F.lit(0), last, F.lit(_WINDOWS_PER_CHUNK)),
            lambda first: F.struct(
                F.lit(width).alias("width"),
                F.lit(n).alias("n"),
                first.alias("first"),
                F.slice(hashes, first + 1, _WINDOWS_PER_CHUNK + n - 1).alias("hashes"),
            ),
        )

    at, none = F.col("at"), F.lit(None).cast("long")
    inner = (
        F.when(F.col("n") > i + 1, F.get("hashes", at + i))
        for i in range(widths[-1] - gram)
    )
    staying = F.least(none, none, *inner)
    leaving = F.get("hashes", at - 1)
    entering = F.get("hashes", at + F.col("n") - 1)
    keeps_the_same = (at > 0) & (staying < F.least(leaving, entering))
    windows = F.when(
        F.col("n_words") >= F.col("width"), _window_starts(F.col("hashes"), F.col("n"))
    )
    # Each array is a column that the next step uses twice, and each explode is an outer one, so the
    # optimizer has no reason to copy an array's expression into a loop or a filter.
    return (
        texts.select("doc_id", "text_key", _extract_words())
        .withColumns({"n_words": F.size("words"), **grams})
        .select(*_DOCUMENT_COLUMNS, F.inline_outer(F.concat(*map(stretches, widths))))
        .withColumn("at", F.explode_outer(windows))
        .filter(~keeps_the_same.eqNullSafe(True))
        .withColumn("start", F.col("first") + F.coalesce(at, F.lit(0)))
        .select(
            *_DOCUMENT_COLUMNS,
            "width",
            "start",
            F.least(staying, entering).alias("fingerprint"),
        )
    )


def _match_fingerprints(fingerprints: DataFrame, known: DataFrame) -> DataFrame:
    """Each document's ``n_words``, and the ``hits`` of its fingerprints among the known ones."""
    known = broadcast_if_small(known.withColumn("is_hit", F.lit(True)))
    return (
        lookup_join(fingerprints, known, "fingerprint", "left")
        .filter("is_hit OR start = 0")
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            F.collect_set(F.when(F.col("is_hit"), F.struct("start", "width"))).alias(
                "hits"
            )
        )
    )


def _verify_matches(
    texts: DataFrame, screened: DataFrame, windows: DataFrame, gram: int
) -> DataFrame:
    """The ``spans`` and ``item_ids`` of the documents in which a hit grows into a whole window."""
    suspects = screened.filter(F.size("hits") > 0).select("doc_id", "text_key", "hits")
    suspects = broadcast_if_small(
        suspects.toDF("id", "key", "hits"), 32 * F.size("hits")
    )
    is_suspect = F.col("doc_id").eqNullSafe(F.col("id")) & (
        F.col("text_key") == F.col("key")
    )

    def windows_that_keep(hit: Column) -> Column:
        width = hit["width"]
        last = F.least(
            hit["start"] + F.greatest(width - gram, F.lit(0)), F.size("words") - width
        )

        def window_at(at: Column) -> Column:
            phrase = F.array_join(F.slice("words", at + 1, width), " ")
            run = F.struct(at.alias("start"), (at + width).alias("end"))
            return F.struct(run.alias("run"), phrase.alias("phrase"))

        return F.transform(F.sequence(hit["start"], last), window_at)

    extended = F.flatten(F.transform("hits", windows_that_keep))
    candidates = (
        texts.join(suspects, is_suspect)
        .select("doc_id", "text_key", "hits", _extract_words())
        .select("doc_id", "text_key", F.inline_outer(extended))
    )
    phrases = broadcast_if_small(
        windows.select("phrase", "item_id"), 2 * F.octet_length("phrase")
    )
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    return (
        lookup_join(candidates, phrases, "phrase")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("run").alias("runs"), item_ids)
        .withColumn("covered", _covered_positions(F.col("runs")))
        .select(
            "doc_id",
            "text_key",
            _positions_to_spans(F.col("covered")).alias("spans"),
            "item_ids",
        )
    )


def _covered_positions(runs: Column) -> Column:
    """The positions inside any of the runs, in order."""
    positions = F.transform(runs, lambda run: F.sequence(run["start"], run["end"] - 1))
    return F.sort_array(F.array_distinct(F.flatten(positions)))


def _positions_to_spans(positions: Column) -> Column:
    """Ordered positions as stretches without a gap."""
    firsts = F.filter(
        positions, lambda at, i: ~F.get(positions, i - 1).eqNullSafe(at - 1)
    )
    lasts = F.filter(
        positions, lambda at, i: ~F.get(positions, i + 1).eqNullSafe(at + 1)
    )
    return F.zip_with(
        firsts, lasts, lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end"))
    )
