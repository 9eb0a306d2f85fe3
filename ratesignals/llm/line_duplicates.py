"""Removal of lines and long passages that repeat earlier ones, up to changed words.

Texts are compared in pieces, so that a passage is found inside lines that differ
elsewhere.  A line is cut before each word whose hash is low and the least of the seven
words on both sides: equal passages are cut alike, wherever they stand, and a piece has
eight words or more.  Successive repeated pieces go if they make up a whole line or
add up to a long passage.

Two pieces are alike if their word sequences are equal or one word inserted,
deleted or replaced turns one into the other.

- Such an edit leaves the first or the last words of a piece intact.  So only pieces
  that share their beginning or their end with another one are looked at; for all
  others nothing but hashes is ever moved.
- Of those, equal pieces collapse into their earliest occurrence.
- The rest meet in a *deletion neighbourhood*: each piece emits a hash for every way of
  leaving out one word.  A replaced word leaves equal remainders at the same place, an
  inserted word leaves the other piece.  Whoever meets an earlier piece there goes.

The position of a piece is its document's id, then its place in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratesignals.llm.joins import small_side
from ratesignals.session import materialize

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"

#: Shorter lines, such as greetings and headings, may repeat.
MIN_WORDS = 8
#: Words in successive repeated pieces that make a long passage.  The passage itself
#: is longer: at both ends it reaches into pieces that differ.
PASSAGE_WORDS = 16
#: A quarter of all hashes are lower.  Nearly every least one of fifteen is among them.
LOW_HASH = -(1 << 62)


def _words(line: Column) -> Column:
    odd = line.startswith(" ") | line.endswith(" ") | line.contains("  ")
    for space in "\t\x0b\x0c\r":
        odd |= line.contains(space)
    # Splitting at a plain space is much faster.
    return F.when(odd, F.split(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), f"{SPACE}+")).otherwise(F.split(line, " "))


def _long_lines(documents: DataFrame, min_words: int) -> DataFrame:
    """Lines of ``min_words`` or more: number among all lines, number among these, and content."""
    enough = f"^{SPACE}*+{WORD}++(?:{SPACE}++{WORD}++){{{min_words - 1}}}"
    lines = F.transform(F.split("text", "\n"), lambda content, line: F.struct(line.alias("line"), content.alias("content")))
    lines = documents.select("doc_id", F.posexplode(F.filter(lines, lambda x: x["content"].rlike(enough))).alias("nth", "of"))
    return lines.select("doc_id", "nth", "of.line", "of.content")


def _ends(text: Column, size: Column, min_words: int) -> Column:
    """Hashes of a piece's first and of its last words.

    About half the words count, in steps of two; where a piece one word shorter has
    fewer, both numbers do.
    """
    half = F.floor(size / 4).cast("int") * 2

    def ends(n: Column) -> list[Column]:
        return [F.xxhash64(F.lit(k), F.call_function("substring_index", text, F.lit(" "), m)) for k, m in enumerate((n, -n))]

    return F.when((size % 4 == 0) & (size > min_words), F.array(*ends(half), *ends(half - 2))).otherwise(F.array(*ends(half)))


def _pieces(documents: DataFrame, min_words: int, cut: bool) -> DataFrame:
    """Pieces with their place, hashes, and number of words; without ``cut``, whole lines."""
    lines = _long_lines(documents, min_words).select("doc_id", "nth", "line", _words(F.col("content")).alias("words"))
    lines = lines.select("*", F.size("words").alias("line_size"))
    if cut:
        lines = lines.select("*", F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
        low = F.transform("hashes", lambda h, i: F.when(h < LOW_HASH, i))
        lines = lines.select("*", F.array_compact(low).alias("low"))

    def begins(i: Column) -> Column:
        own, around = F.get("hashes", i), F.lit(min_words - 1)
        return ((i >= min_words) & (i <= F.col("line_size") - min_words) & (F.array_min(F.slice("hashes", i - min_words + 2, around)) > own)
                & (F.array_min(F.slice("hashes", i + 2, around)) >= own))

    inner = F.filter("low", begins) if cut else F.array().cast("array<int>")
    lines = lines.select("*", F.concat(F.array(F.lit(0)), inner, F.array("line_size")).alias("bounds"))

    def piece(first: Column, k: Column) -> Column:
        size = F.get("bounds", k + 1) - first
        return F.struct(first.alias("first"), size.alias("size"), F.array_join(F.slice("words", first + 1, size), " ").alias("text"))

    pieces = F.transform(F.slice("bounds", F.lit(1), F.size("bounds") - 1), piece)
    pieces = lines.select("doc_id", "nth", "line", "line_size", F.explode(pieces).alias("piece")).select("doc_id", "nth", "line", "line_size", "piece.*")
    return pieces.select("doc_id", "nth", "line", "line_size", "first", "size", F.xxhash64("text").alias("h1"), F.hash("text").alias("h2"),
                         _ends(F.col("text"), F.col("size"), min_words).alias("ends"))


def _alike(documents: DataFrame, near: DataFrame, min_words: int) -> DataFrame:
    """Pieces ``(h1, h2)`` of ``near`` with an earlier one that is one edit away."""
    near = materialize(near.orderBy("at").select(F.monotonically_increasing_id().alias("no"), "at.*", "size", "h1", "h2"), "near-pieces")
    texts = documents.join(small_side(materialize(near.select("doc_id").distinct(), "near-documents")), "doc_id", "left_semi")
    found = _long_lines(texts, min_words).join(small_side(near), ["doc_id", "line"])
    found = found.select("no", "size", F.slice(_words(F.col("content")), F.col("first") + 1, F.col("size")).alias("words")).dropDuplicates(["no"])

    # Hash of the piece without word i: what stands before i, joined with what
    # stands after it, moved up by one place.
    each = found.select("no", "size", F.posexplode("words").alias("i", "word"))
    each = each.select("no", "size", "i", F.xxhash64("i", "word").alias("here"), F.xxhash64(F.col("i") - 1, "word").alias("moved"))
    piece = Window.partitionBy("no")
    before = piece.orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    upto = piece.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    rest = F.coalesce(F.bit_xor("here").over(before), F.lit(0)).bitwiseXOR(
        F.bit_xor("moved").over(piece)).bitwiseXOR(F.bit_xor("moved").over(upto))
    each = each.select("no", "size", "i", rest.alias("rest"), F.bit_xor("here").over(piece).alias("whole"))
    left = F.struct(F.col("i").alias("left_out"), (F.col("size") - 1).alias("size"), F.col("rest").alias("hash"))
    whole = F.struct(F.lit(-1).alias("left_out"), F.col("size").alias("size"), F.col("whole").alias("hash"))
    variants = each.select("no", F.explode(F.when(F.col("i") == 0, F.array(left, whole)).otherwise(F.array(left))).alias("v")).select("no", "v.*")

    meeting = Window.partitionBy("hash", "size")
    is_whole = F.col("left_out") == -1
    variants = variants.select(
        "no", is_whole.alias("is_whole"), F.min("no").over(Window.partitionBy("hash", "size", "left_out")).alias("replaced"),
        F.min(F.when(is_whole, F.col("no"))).over(meeting).alias("shorter"), F.min(F.when(~is_whole, F.col("no"))).over(meeting).alias("longer"))
    earlier = F.when(F.col("is_whole"), F.col("longer")).otherwise(F.least("replaced", "shorter"))
    return near.join(variants.where(earlier < F.col("no")).select("no").distinct(), "no", "left_semi").select("h1", "h2")


def _repeated(documents: DataFrame, min_words: int, cut: bool) -> DataFrame:
    """Every piece, or whole line without ``cut``, that an earlier one is equal to or one word away from."""
    pieces = materialize(_pieces(documents, min_words, cut), "pieces")
    same_end = Window.partitionBy("end")
    shared = pieces.select("h1", F.explode("ends").alias("end")).select(
        "h1", F.count("*").over(same_end).alias("n"), (F.min("h1").over(same_end) < F.max("h1").over(same_end)).alias("near"))
    shared = materialize(shared.where("n > 1").groupBy("h1").agg(F.max("near").alias("near")), "shared-ends")
    pieces = materialize(pieces.drop("ends").join(small_side(shared), "h1"), "candidates")

    at = F.struct("doc_id", "line", "first")
    distinct = pieces.groupBy("h1", "h2").agg(
        F.min(at).alias("at"), F.count("*").alias("copies"), F.first("size").alias("size"), F.max("near").alias("near"))
    distinct = materialize(distinct.where("near or copies > 1"), "distinct-pieces")
    alike = _alike(documents, distinct.where("near"), min_words).withColumn("alike", F.lit(True))
    verdicts = distinct.join(alike, ["h1", "h2"], "left").where("alike or copies > 1")
    verdicts = materialize(verdicts.select("h1", "h2", F.col("at").alias("earliest"), F.coalesce("alike", F.lit(False)).alias("alike")), "piece-verdicts")
    return pieces.join(small_side(verdicts), ["h1", "h2"]).where(F.col("alike") | (at > F.col("earliest"))).select(
        "doc_id", "nth", "line", "line_size", "first", "size")


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to remove, as ``doc_id`` and an array ``places`` of line numbers from 0.

    A line goes if an earlier line is equal to it or one word away from it,
    white space aside.  Lines of fewer than ``min_words`` words stay.
    """
    return _repeated(documents, min_words, cut=False).groupBy("doc_id").agg(F.collect_set("line").alias("places"))


def _removals(repeated: DataFrame) -> DataFrame:
    """Per document the lines that go whole, ``gone``, and the words that go from others, ``cuts``.

    Lines too short to be compared stay, and don't end a passage.
    """
    text = Window.partitionBy("doc_id").orderBy("nth", "first")
    end = F.col("first") + F.col("size")
    follows = F.when(F.col("first") > 0, (F.lag("nth").over(text) == F.col("nth")) & (F.lag(end).over(text) == F.col("first"))).otherwise(
        (F.lag("nth").over(text) == F.col("nth") - 1) & (F.lag(end == F.col("line_size")).over(text)))
    runs = repeated.distinct()  # a document that is there twice counts once
    runs = runs.withColumn("begins", F.when(follows, 0).otherwise(1)).withColumn("run", F.sum("begins").over(text))
    runs = runs.withColumn("passage", F.sum("size").over(Window.partitionBy("doc_id", "run")))
    whole = F.sum("size").over(Window.partitionBy("doc_id", "nth")) == F.col("line_size")
    runs = runs.withColumn("whole", whole).where(F.col("whole") | (F.col("passage") >= PASSAGE_WORDS))
    cuts = runs.groupBy("doc_id", "line", "run", "whole").agg(F.min("first").alias("first"), F.max(end).alias("end"))
    return cuts.groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("whole"), F.col("line"))).alias("gone"),
        F.sort_array(F.collect_list(F.when(~F.col("whole"), F.struct("line", "first", "end")))).alias("cuts"))


def _without_words(line: Column, cuts: Column) -> Column:
    """The line without the words from ``first`` up to ``end`` of each cut; other white space stays."""
    indent = F.when(line.rlike(f"^{SPACE}"), 1).otherwise(0)  # a part of its own before the first word

    def rest(words: Column) -> Column:
        def kept(start: Column, end: Column) -> Column:
            start, end = (F.when(at == 0, 0).otherwise(at + indent) for at in (start, end))
            return F.array_join(F.slice(words, start + 1, end - start), "")

        starts = F.concat(F.array(F.lit(0)), F.transform(cuts, lambda c: c["end"]))
        ends = F.concat(F.transform(cuts, lambda c: c["first"]), F.array(F.size(words) - indent))
        return F.array_join(F.zip_with(starts, ends, kept), "")

    # An array of one, so that the line is split once and not for each cut.
    return F.transform(F.array(F.split(line, f"(?<={SPACE})(?={WORD})")), rest)[0]


def _rest(text: Column, gone: Column, cuts: Column) -> Column:
    def line(content: Column, at: Column) -> Column:
        return F.when(F.array_contains(gone, at), F.lit(None)).when(
            F.array_contains(cuts["line"], at), _without_words(content, F.filter(cuts, lambda c: c["line"] == at))).otherwise(content)

    return F.array_join(F.transform(F.split(text, "\n"), line), "\n")  # leaves out nulls


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without repeated lines and passages, with a column ``lines_removed``.

    ``lines_removed`` counts lines that went whole and replaces a column of that name.
    ``text`` keeps the rest as it is, and ``n_chars``, where present, follows the new
    text.  A null text and a row without an id stay unchanged.  Rows that repeat an id
    are documents of their own if their texts differ, and one document if not.
    """
    columns = [c for c in documents.columns if c != "lines_removed"]
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    usable = documents.where("doc_id is not null and text is not null").select(key.alias("doc_id"), "text")
    removals = materialize(_removals(_repeated(usable, MIN_WORDS, cut=True)), "removals").withColumnRenamed("doc_id", "key")

    # The row travels as one column, so that its names can't clash with those used here.
    rows = documents.select(F.struct(*columns).alias("row"), key.alias("key"))
    joined = rows.join(small_side(removals), "key", "left")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(_rest(F.col("row.text"), F.col("gone"), F.col("cuts")))
    joined = joined.select("row", text.alias("text"), F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return joined.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in columns], "lines_removed")


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without the lines and long passages that repeat an earlier one."""
    return without_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
