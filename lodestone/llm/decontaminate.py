"""Finding benchmark passages in training documents by winnowing.

Both sides are reduced to fingerprints: of every six consecutive five-word
hashes the smallest is kept. Any ten words in a row that two texts share hold
six equal hashes, so both texts keep the same fingerprint there and a join on
fingerprints misses nothing. Each hit is then extended: the ten-word windows
of the benchmark item around it are compared with the document word by word.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.llm.components import sent_if_small, written

WINDOW = 10                    # words of a passage that counts
_GRAM, _KEEP = 5, 6            # _GRAM + _KEEP - 1 = WINDOW
_SEGMENT = 60_000              # words of a document searched as one row
_POSITION_BITS = 16            # enough for a segment and its overlap
# Arrays are unfolded with explode_outer: for explode, Spark adds a filter on the array's size
# below all the steps that build it, and so would build it twice at every step.


def bind(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), 0)


def words_of(text: Column) -> Column:
    """Words of a text: runs of letters and digits, A-Z in lower case; everything beyond ASCII counts as a letter."""
    def lower(word: Column) -> Column:
        # lower would change other letters too; translate is slow.
        return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
            F.translate(word, string.ascii_uppercase, string.ascii_lowercase))

    words = F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.transform(F.array_remove(words, ""), lower)


def _segments(rows: DataFrame, kept: list[str]) -> DataFrame:
    """Rows of at most ``_SEGMENT`` windows: ``at`` (words before it), ``words``, with ``n_words`` of the whole text."""
    def part(at: Column, words: Column) -> Column:
        return F.struct(at.alias("at"), words.alias("words"))

    words = F.col("words")
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - WINDOW, F.lit(0)), F.lit(_SEGMENT))
    cut = F.when(F.size(words) < _SEGMENT + WINDOW, F.array(part(F.lit(0), words))).otherwise(
        F.transform(starts, lambda s: part(s, F.slice(words, s + 1, _SEGMENT + WINDOW - 1))))
    return (rows.select(*kept, F.size(words).cast("long").alias("n_words"), F.explode_outer(cut).alias("segment"))
            .select(*kept, "n_words", "segment.at", "segment.words"))


def _marks(words: Column) -> Column:
    """The kept hashes of a segment, their lowest bits replaced by the position.

    Past the end a hash covers fewer words; such marks are surplus and match nothing.
    """
    def hashes(w: Column) -> Column:
        return F.transform(w, lambda first, i: F.shiftleft(F.shiftright(
            F.xxhash64(first, *[F.get(w, i + k) for k in range(1, _GRAM)]), _POSITION_BITS), _POSITION_BITS)
            .bitwiseOR(i.cast("long")))

    def smallest(h: Column) -> Column:
        return F.transform(h, lambda first, i: F.least(first, *[F.get(h, i + k) for k in range(1, _KEEP)]))

    return F.array_distinct(bind(bind(words, hashes), smallest))


def _position(mark: Column) -> Column:
    return mark.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).cast("int")


def _phrase(words: Column, start: Column, length: int) -> Column:
    return F.array_join(F.slice(words, start + 1, length), " ")


def _item_fingerprints(items: DataFrame) -> DataFrame:
    """``mark``, ``item_id`` and ``windows``: the ten-word windows around each kept hash of the items."""
    position = _position(F.col("kept"))
    starts = F.sequence(F.greatest(position - (WINDOW - _GRAM), F.lit(0)),
                        F.least(position, F.size("words") - WINDOW))
    windows = F.transform(starts, lambda s: F.struct(
        (position - s).alias("back"), _phrase(F.col("words"), s, WINDOW).alias("phrase")))
    return (_segments(items.where(F.size("words") >= WINDOW), ["item_id"])
            .select("item_id", "words", F.explode_outer(_marks(F.col("words"))).alias("kept"))
            .where(position <= F.size("words") - _GRAM)
            .select(F.shiftright("kept", _POSITION_BITS).alias("mark"), "item_id", windows.alias("windows")))


def _short_hits(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """Hits of items shorter than a window, each sought as a whole; None if there are no such items."""
    short = items.where(F.size("words").between(1, WINDOW - 1)).select(
        "item_id", F.size("words").alias("length"), F.array_join("words", " ").alias("phrase"))
    lengths = sorted(r["length"] for r in short.select("length").distinct().collect())  # nine at most
    if not lengths:
        return None
    words = F.col("words")

    def phrases(n: int) -> Column:
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(0), F.greatest(F.size(words) - n, F.lit(0))))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda s: F.struct(
            s.alias("start"), F.lit(n).alias("length"), _phrase(words, s, n).alias("phrase")))

    return (_segments(docs, ["doc_id"])
            .select("doc_id", "at", F.explode_outer(F.concat(*map(phrases, lengths))).alias("p"))
            .select("doc_id", (F.col("at") + F.col("p.start")).alias("start"), "p.length", "p.phrase")
            .join(short, ["length", "phrase"])
            .select("doc_id", F.lit(0).cast("long").alias("n_words"), "item_id",
                    F.array(F.struct("start", (F.col("start") + F.col("length")).alias("end"))).alias("spans")))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of every document occurs in the items of ``benchmark``.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``. A document word is hit if it lies in ten consecutive words
    of an item, or in a whole item of fewer words. Returns ``doc_id``,
    ``n_words``, ``n_hit``, ``n_items`` (items found), ``items_sha256`` (of
    their ids as text, sorted and joined by commas) and ``contaminated``.
    Null texts have no words; items without ``item_id`` mark words but aren't
    counted. Rows that repeat a ``doc_id`` are returned once, with the hits of
    all of them.
    """
    texts = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).distinct()
    known = sent_if_small(written(_item_fingerprints(items), "fingerprints"))

    # Only ids and places go into the search. One row more for each document keeps those without a hit;
    # its key is spread and never matches.
    none = F.lit(None).cast("long")
    marks = F.concat(F.when(F.col("at") == 0, F.array(none)).otherwise(F.array().cast("array<long>")),
                     _marks(F.col("words")))
    sought = (_segments(texts, ["doc_id"])
              .select("doc_id", "n_words", "at", F.explode_outer(marks).alias("kept"))
              .withColumn("mark", F.coalesce(F.shiftright("kept", _POSITION_BITS), F.xxhash64("doc_id"))))
    met = written(sought.join(known, "mark", "left").where("item_id IS NOT NULL OR windows IS NOT NULL OR kept IS NULL")
                  .select("doc_id", "n_words", "at", _position(F.col("kept")).alias("start"), "item_id", "windows"), "met")

    # The words of documents with equal fingerprints are fetched once, to compare the passages around these.
    places = met.where("start IS NOT NULL").select(F.col("doc_id").alias("_doc"), F.col("at").alias("_at"),
                                                   "start", "item_id", "windows")
    hit = sent_if_small(written(places.select("_doc").distinct(), "hit"))
    near = _segments(docs.join(hit, F.col("doc_id").eqNullSafe(F.col("_doc")), "left_semi")
                     .select("doc_id", words_of(F.col("text")).alias("words")), ["doc_id"])
    start = F.col("start")
    same = F.filter("windows", lambda w: (start >= w["back"]) & (
        _phrase(F.col("words"), F.greatest(start - w["back"], F.lit(0)), WINDOW) == w["phrase"]))
    spans = F.transform(same, lambda w: F.struct(
        (F.col("at") + start - w["back"]).alias("start"), (F.col("at") + start - w["back"] + WINDOW).alias("end")))
    zero = F.lit(0).cast("long")
    hits = (near.join(places, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("at") == F.col("_at")))
            .select("doc_id", zero.alias("n_words"), "item_id", spans.alias("spans")))
    hits = hits.unionByName(met.where("start IS NULL").select("doc_id", "n_words"), allowMissingColumns=True)
    short = _short_hits(texts, items)
    if short is not None:
        hits = hits.unionByName(short)

    found = hits.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.collect_set(F.when(F.size("spans") > 0, F.col("item_id").cast("string"))).alias("items"))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach")),
        lambda a, s: F.struct((a["words"] + F.greatest(s["end"] - F.greatest(s["start"], a["reach"]), F.lit(0))).alias("words"),
                              F.greatest(s["end"], a["reach"]).alias("reach")), lambda a: a["words"])
    return found.select(
        "doc_id", "n_words", covered.cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (covered > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no passage with ``benchmark``, with all their columns."""
    dirty = written(find_contamination(docs, benchmark).where("contaminated AND doc_id IS NOT NULL")
                    .select("doc_id"), "contaminated")
    return docs.join(dirty, "doc_id", "left_anti").select(docs.columns)
