"""Finds credentials in documents and tells live-looking ones from examples.

Patterns find the candidates. How a value spreads over the corpus then says
what it is: a key pasted into many repositories of different owners comes
from a manual or a tutorial, one that a single owner has is probably real.
Only candidates are shuffled, never texts, and a value that a large share of
all documents holds is first reduced to its distinct owners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.near_duplicates import sifted
from tessera.llm.text import settled

#: Kind, pattern, group that holds the credential, its least length, and what
#: every text with a match that long has.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8,
     r"""(?i)(?:passw(?:or)?d|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}"""),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16, r"AKIA[A-Z0-9]{12}"),
    ("hex", r"[0-9a-f]{32,}", 0, 32, r"[0-9a-f]{32}"),
    # Long runs that mix lower case, upper case and digits, whatever stands before them.
    ("mixed", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{24,}", 0, 24,
     r"[A-Za-z0-9+/_-]{24}"),
)
_MIXED = 3
_SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _spans(text: Column, kind: int) -> Column:
    """Places of one pattern, in code points, with the credential in each.
    The lengths of the matches and of the gaps between them add up to the
    positions."""
    _, pattern, group, least, present = PATTERNS[kind]
    none = F.array().cast(f"array<{_SPAN}>")
    steps = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def step(done: Column, s: Column) -> Column:
        start = done["at"] + F.length(s["gap"])
        end = start + F.length(s["hit"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), s["value"].alias("value"))
        spans = F.when(F.length(s["value"]) >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    walked = F.aggregate(F.filter(steps, lambda s: s["hit"].isNotNull()), F.struct(F.lit(0).alias("at"), none.alias("spans")), step)
    return F.when(text.rlike(present), walked["spans"]).otherwise(none)


def find_secrets(docs: DataFrame, repository: str = "source", owner: str = "source", widely: int = 3) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, and the columns that name a
    document's repository and its owner): ``doc_id`` and ``secrets``, an array
    by start and kind of ``start``, ``end`` (code points, end exclusive),
    ``kind``, ``value``, ``repositories`` and ``owners`` (how many have the
    value anywhere in the corpus) and ``live``: fewer than ``widely`` owners.

    ``assign``, ``access`` and ``hex`` candidates are always kept; ``mixed``
    ones only if live and apart from all others. A null text is empty; a
    missing repository or owner counts as one of its own. Repeated rows stay;
    other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = docs.select(
        "doc_id", F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.sort_array(F.concat(*[_spans(text, kind) for kind in range(len(PATTERNS))])).alias("spans"))
    rows = settled(scanned.withColumn("row", F.monotonically_increasing_id()))
    spans = rows.select("row", "repository", "owner", F.explode("spans").alias("s")).withColumn("hash", F.xxhash64("s.value"))
    uses = spans.select("hash", "repository", "owner").distinct().groupBy("hash").agg(
        F.count_distinct("repository").cast("int").alias("repositories"), F.count_distinct("owner").cast("int").alias("owners"))
    names = F.array(*[F.lit(p[0]) for p in PATTERNS])
    found = spans.join(uses, "hash").groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "s.start", F.col("s.kind").alias("order"), "s.end", names[F.col("s.kind")].alias("kind"), "s.value", "repositories", "owners",
        (F.col("owners") < widely).alias("live")))).alias("secrets"))
    fixed = F.filter("secrets", lambda s: s["order"] != _MIXED)
    kept = F.filter("secrets", lambda s: (s["order"] != _MIXED) | (s["live"] & ~F.exists(
        fixed, lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"]))))
    return rows.join(found.select("row", kept.alias("secrets")), "row", "left").select(
        "doc_id", F.coalesce("secrets", F.array().cast(found.schema["secrets"].dataType)).alias("secrets"))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]", **options) -> DataFrame:
    """``docs`` with every live-looking credential in ``text`` replaced by
    ``mark`` where it was found; equal words elsewhere, widely copied examples
    and all other rows and columns stay as they are. Options are those of ``find_secrets``."""
    # Equal texts hold the same credentials; ids may be missing or shared.
    version = F.xxhash64("text").alias("version")
    # Each match ends with its credential.
    place = F.struct((F.col("s.end") - F.length("s.value")).alias("start"), "s.end")
    live = settled(find_secrets(docs.withColumn("doc_id", F.struct("doc_id", version)), **options)
                   .select("doc_id.version", F.explode("secrets").alias("s")).where("s.live")
                   .groupBy("version").agg(F.sort_array(F.collect_set(place)).alias("places")))
    whole = docs.select(version, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    # Only texts that may hold a credential are sent to where its places are.
    whole = sifted(whole, F.col("version"), live)
    joined = whole.where("maybe").join(live, "version", "left")
    text = F.col("row.text")

    def hide(done: Column, place: Column) -> Column:
        # A place that overlaps the one before it shares its mark.
        before = F.concat(done["clean"], F.substring(text, done["at"] + 1, place["start"] - done["at"]), F.lit(mark))
        return F.struct(F.greatest(done["at"], place["end"]).alias("at"),
                        F.when(place["start"] >= done["at"], before).otherwise(done["clean"]).alias("clean"))

    clean = F.aggregate("places", F.struct(F.lit(0).alias("at"), F.lit("").alias("clean")), hide,
                        lambda done: F.concat(done["clean"], F.substring(text, done["at"] + 1, F.length(text))))
    hidden = joined.select(*[F.coalesce(clean, text).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
    return whole.where("not maybe").select("row.*").unionAll(hidden)
