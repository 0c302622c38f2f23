"""Removes lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join. A line's tokens are its runs of five words; they
are ordered by rarity, and two lines can only be similar enough if they share
one of the rarest few of each. Only these few are shuffled, once for each
distinct line. Length and position filters and a bitmap bound discard
most meetings, and the rest is decided on the whole token sets.

Lines that share a token are first compared with the earliest of them, and
only those that this leaves undecided with the others, so a large group of
copies costs its size and not its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cohortlab.llm.expressions import SPACES, bind, gram_hash, gram_starts, split_words
from cohortlab.session import job_folder

TOKEN_WORDS = 5
BUCKETS = 1 << 16
BROADCAST_LINES = 1 << 20


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once to the job's shared folder."""
    folder = job_folder(rows.sparkSession, f"lines-{name}")
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _small(names: DataFrame) -> DataFrame:
    """The names with a broadcast hint if there are few enough; else Spark shuffles the other side to them."""
    return F.broadcast(names) if names.count() <= BROADCAST_LINES else names


def _tokens(words: Column) -> Column:
    """Distinct hashes of the runs of five words; of the whole line if it has fewer."""
    return F.when(F.size(words) < TOKEN_WORDS, F.array(F.xxhash64(F.array_join(words, " ")))).otherwise(
        F.array_distinct(F.transform(gram_starts(words, TOKEN_WORDS), lambda at: gram_hash(words, at, TOKEN_WORDS))))


def _rarity(lines: DataFrame) -> Column:
    """For each hash bucket how often tokens of all lines fall into it, as the upper 12 bits of 63: one array."""
    words = lines.select(split_words(F.col("line")).alias("words"))
    tokens = words.select("words", F.explode(gram_starts(F.col("words"), TOKEN_WORDS)).alias("at")).select(
        gram_hash(F.col("words"), F.col("at"), TOKEN_WORDS).alias("token"))
    counts = tokens.groupBy(F.col("token").bitwiseAND(BUCKETS - 1).cast("int").alias("bucket")).agg(
        F.count("*").alias("n"))
    buckets = lines.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    table = _stored(buckets.join(counts, "bucket", "left").agg(
        F.sort_array(F.collect_list(F.struct("bucket", F.coalesce("n", F.lit(0)).alias("n")))).alias("all"),
        F.greatest(F.avg("n"), F.lit(1.0)).alias("mean")), "rarity")
    return table.select(F.transform("all", lambda x: F.shiftleft(F.least(
        x["n"] * 512 / F.col("mean"), F.lit(4095)).cast("long"), 51))).scalar()


def _need(n: Column, percent: int) -> Column:
    return F.ceil(n * percent / F.lit(100)).cast("int")


def _bitmap(tokens: Column, part: int) -> Column:
    """64 of the 256 bits that tokens set by their hashes."""
    mine = F.filter(tokens, lambda t: F.shiftrightunsigned(t, 6).bitwiseAND(3) == part)
    one = F.lit(1).cast("long")
    return F.aggregate(mine, F.lit(0).cast("long"), lambda bits, t: bits.bitwiseOR(
        F.call_function("shiftleft", one, t.bitwiseAND(63).cast("int"))))


def _prefix(tokens: Column, rarity: Column, percent: int) -> Column:
    """The rarest tokens of a line in order: as many as it may miss, and one more."""
    ordered = F.sort_array(F.transform(tokens, lambda t: F.get(rarity, t.bitwiseAND(BUCKETS - 1).cast("int")).bitwiseOR(
        F.shiftrightunsigned(t, 13))))
    return F.slice(ordered, F.lit(1), F.size(tokens) - _need(F.size(tokens), percent) + 1)


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, text_hash, line_no) of the lines of ``docs`` that an earlier line makes redundant.

    Lines are in order of doc_id, then of a hash of the text, then of their
    place. A line goes if an earlier one is equal or if their token sets have a
    Jaccard similarity of ``percent`` or more, whether or not that earlier line
    goes too. Lines without a word never go, and null texts have none. Rows
    with the same doc_id and text count as one document.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias(
        "line_no", "line")).where(F.length(F.trim("line", F.lit(" " + SPACES))) > 0)
    lines = lines.withColumn("name", F.xxhash64("line"))
    place = F.struct("doc_id", "text_hash", "line_no")
    rows = lines.select("name", place.alias("place"), "line", _rarity(lines).alias("rarity")).select(
        "name", "place", bind(bind(split_words(F.col("line")), _tokens), lambda tokens: _prefix(
            tokens, F.col("rarity"), percent)).alias("own"))
    distinct = _stored(rows.groupBy("name").agg(
        F.min("place").alias("first"), (F.min("place") != F.max("place")).alias("again"), F.first("own").alias("own")), "distinct")

    meets = distinct.select("name", F.posexplode("own").alias("at", "token"))
    meets = meets.withColumn("size", F.count("*").over(Window.partitionBy("token"))).where("size > 1").drop("size")
    meets = _stored(meets, "meets")
    wanted = meets.select("name").distinct()
    sets = lines.select("name", "line").join(_small(wanted), "name").groupBy("name").agg(F.first("line").alias("line"))
    sets = sets.select("name", bind(split_words(F.col("line")), _tokens).alias("set"))
    sets = _stored(sets.select("name", "set", F.size("set").alias("n"), *[
        _bitmap(F.col("set"), k).alias(f"bits{k}") for k in range(4)]), "sets")
    meets = _stored(meets.join(sets.drop("set"), "name").join(distinct.select("name", "first"), "name"), "bounds")

    def similar(pairs: DataFrame) -> DataFrame:
        """The later lines of those (early, late) pairs whose whole sets are similar enough."""
        both = pairs.distinct().join(sets.select(F.col("name").alias("early"), F.col("set").alias("x")), "early").join(
            sets.select(F.col("name").alias("late"), F.col("set").alias("y")), "late")
        common = F.size(F.array_intersect("x", "y"))
        return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select(
            F.col("late").alias("name")).distinct()

    def possible(before: Column) -> Column:
        """Whether the overlap can be large enough: by both lengths, by the tokens from this one on and ``before``
        it, and by the bits in which the lines differ."""
        small, total = F.least("a.n", "b.n"), F.col("a.n") + F.col("b.n")
        rest = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at")) + before
        differ = sum((F.bit_count(F.col(f"a.bits{k}").bitwiseXOR(F.col(f"b.bits{k}"))) for k in range(4)), F.lit(0))
        return (100 * small >= percent * (total - small)) & ((100 + percent) * rest >= percent * total) & (
            (100 + percent) * (total - differ) >= 2 * percent * total)

    heads = meets.groupBy("token").agg(F.min_by(F.struct(*[c for c in meets.columns if c != "token"]), "first").alias(
        "head")).select("token", "head.*")
    star = meets.alias("b").join(heads.alias("a"), F.col("a.token") == F.col("b.token")).where(
        "a.name <> b.name").where(possible(F.least("a.at", "b.at")))
    gone = _stored(similar(star.select(F.col("a.name").alias("early"), F.col("b.name").alias("late"))), "gone")

    # Similar lines have no common token before their first one, so it is enough to find each pair there.
    rest = meets.alias("a").join(meets.join(gone, "name", "left_anti").alias("b"), (
        F.col("a.token") == F.col("b.token")) & (F.col("a.first") < F.col("b.first")) & possible(F.lit(0)))
    gone = gone.unionByName(similar(rest.select(F.col("a.name").alias("early"), F.col("b.name").alias("late"))))

    acted = _stored(distinct.select("name", "first", "again").join(
        gone.withColumn("gone", F.lit(True)), "name", "left").where("again OR gone"), "acted")
    return lines.drop("line").join(_small(acted), "name").where(
        F.coalesce("gone", F.lit(False)) | (place != F.col("first"))).select("doc_id", "text_hash", "line_no")


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with repeated lines cut out of text, and two more columns: n_lines (before) and n_removed.

    All rows and other columns stay; see repeated_lines for which lines go. A
    text that loses every line becomes empty. A null text stays null with no lines.
    Columns of ``docs`` named n_lines or n_removed are replaced.
    """
    gone = repeated_lines(docs, percent).groupBy("doc_id", "text_hash").agg(F.collect_set("line_no").alias("places"))
    rows = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(gone["doc_id"]) & (F.xxhash64("doc.text") == gone["text_hash"])
    lines = F.split("doc.text", "\n")
    left = F.filter(lines, lambda line, at: ~F.array_contains("places", at))
    cut = rows.join(gone, same, "left").withColumn("cut", F.when(
        F.col("places").isNull(), F.col("doc.text")).otherwise(F.array_join(left, "\n")))
    new = {"text": F.col("cut"), "n_lines": F.coalesce(F.size(lines), F.lit(0)),
           "n_removed": F.coalesce(F.size("places"), F.lit(0))}
    names = docs.columns + [name for name in new if name not in docs.columns]
    return cut.select(*[new[name].alias(name) if name in new else F.col(f"doc.`{name}`") for name in names])
