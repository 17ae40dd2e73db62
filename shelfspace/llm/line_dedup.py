"""Remove passages that repeat across documents: three-line windows, found globally by hash.

A row is a line of text. Long lines are cut into several rows at places that
depend only on the words around them, so that copies of a passage have the
same rows wherever in a line they stand. White space around a row doesn't count. Every three consecutive rows form a window. Of equal windows
anywhere in the table the first (smallest doc_id, then position) stays. The
others' rows are covered; overlapping and adjoining covers are merged into spans,
and the spans are cut from the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspace.llm.storage import table, written

WHITE = " \t\n\x0b\f\r"
#: A line with the white space before it, and what white space ends the text.
LINE = r"\s*+[^\n]++(?:\s++\z)?"
#: Lines of up to so many characters are one row.
LONG = 100
#: Longer lines are cut after words that end in one of these, about every fifth in most languages and in numbers.
CUT = r"(?<=[adlru37])(?=[ \t\r])"
#: Where no such word comes for long, as in one word said over and over, rows have 17 words: a prime, so that what
#: repeats every few words gives the same rows from any start.
RUN = r"(?:\s*+\S++){1,17}+(?:\s++\z)?"


def _rows(text: str) -> Column:
    lines = F.regexp_extract_all(F.col(text), F.lit(LINE), F.lit(0))
    parts = lambda line: F.when(F.length(line) > LONG, F.split(line, CUT)).otherwise(F.array(line))
    runs = lambda part: F.when(F.length(part) > LONG, F.regexp_extract_all(part, F.lit(RUN), F.lit(0))).otherwise(F.array(part))
    return F.flatten(F.transform(F.flatten(F.transform(lines, parts)), runs))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, version, spans): the row ranges of each document that repeat an earlier window, merged and in order.

    ``version`` is 0, or a hash of the text where several texts have the same doc_id.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    ambiguous = written(docs.groupBy("doc_id").agg(F.min(F.hash("text")).alias("a"), F.max(F.hash("text")).alias("b"))
                        .where("a <> b").select("doc_id", F.lit(True).alias("ambiguous")), "ambiguous")
    version = F.when(F.col("ambiguous"), F.hash("text")).otherwise(0).alias("version")
    hashes = F.transform(_rows("text"), lambda r: F.xxhash64(F.btrim(r, F.lit(WHITE))))
    rows = docs.join(ambiguous, "doc_id", "left").select("doc_id", version, hashes.alias("rows"))
    zipped = F.arrays_zip(F.col("rows"), F.expr("slice(rows, 2, size(rows))").alias("second"), F.expr("slice(rows, 3, size(rows))").alias("third"))
    windows = written(
        rows.where("size(rows) >= 3").select("doc_id", "version", F.posexplode(zipped).alias("at", "w")).where("w.third is not null")
        .select("doc_id", "version", "at", F.xxhash64("w.rows", "w.second", "w.third").alias("a"),
                F.hash("w.rows", "w.second", "w.third").alias("b")), "windows")
    # Most windows stand once; they go by half of the hash alone, before places are compared.
    repeated = written(windows.join(windows.groupBy("a").count().where("count > 1"), "a", "left_semi"), "repeated")
    firsts = repeated.groupBy("a", "b").agg(F.min(F.struct("doc_id", "version", "at")).alias("first"))
    later = repeated.join(firsts, ["a", "b"]).where("struct(doc_id, version, at) > first").select("doc_id", "version", "at").distinct()
    by_doc = Window.partitionBy("doc_id", "version").orderBy("at")
    begins = F.coalesce((F.col("at") > F.lag("at").over(by_doc) + 3).cast("int"), F.lit(1))
    spans = (later.withColumn("begins", begins).withColumn("span", F.sum("begins").over(by_doc))
             .groupBy("doc_id", "version", "span").agg(F.min("at").alias("first"), (F.max("at") + 2).alias("last")))
    return spans.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))


def remove_repeated_lines(docs: DataFrame, count_column: str = "removed_rows") -> DataFrame:
    """``docs`` (doc_id, text, ...) with repeated passages cut out, and in ``count_column`` the number of rows cut.

    Texts without a repeat stay as they are, byte for byte; so do null and
    empty ones, and rows without doc_id. Copies within one document count
    too. Rows that share a doc_id and text lose the same passages; with different
    texts each is a document of its own. A column that already has the name of
    ``count_column`` is replaced.
    """
    spans, text = F.col("s.spans"), F.col("d.text")
    left = F.filter(_rows("d.text"), lambda r, i: ~F.exists(spans, lambda s: i.between(s["first"], s["last"])))
    cut = F.aggregate(spans, F.lit(0), lambda n, s: n + s["last"] - s["first"] + 1)
    new = {"text": F.when(spans.isNull(), text).otherwise(F.regexp_replace(F.array_join(left, ""), r"^\n+", ""))}
    own = (F.col("d.doc_id") == F.col("s.doc_id")) & F.col("s.version").isin(0, F.hash("d.text"))
    return docs.alias("d").join(repeated_spans(docs).alias("s"), own, "left").select(
        *[new.get(c, F.col(f"d.`{c}`")).alias(c) for c in docs.columns if c != count_column],
        F.when(spans.isNull(), 0).otherwise(cut).alias(count_column))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out and n_chars counted anew; documents of which nothing is left go."""
    cut = "rows_cut_" + "_".join(docs.columns)  # no column of docs has this name
    kept = remove_repeated_lines(docs, cut).where((F.col(cut) == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col(cut) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return kept.select(docs.columns)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier document or place already has."""
    return remove_repeated_lines(table(spark, folder, "documents"))
