"""Secret scanning over a ledger of content-addressed texts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One kind of secret; raise ``version`` whenever anything else changes.

    ``hints`` are lower-case strings one of which every match contains; texts
    without them skip the pattern. ``measured`` is the group whose length must
    reach ``at_least`` for a match to count.
    """

    kind: str
    pattern: str
    hints: tuple[str, ...] = ()
    measured: int = 0
    at_least: int = 1
    version: int = 1

    @property
    def id(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        hints=("passw", "secret", "token", "apikey", "api_key"),
        measured=2,
        at_least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", hints=("akia",), at_least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", hints=("private key-----",)),
)
SPAN = "struct<start:int,rank:int,end:int,kind:string>"
LEDGER = f"blob string, rules array<string>, spans array<{SPAN}>"


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of a rule's leftmost, non-overlapping matches, in code points.

    The pieces between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    parts = F.struct(
        F.split(text, rule.pattern, -1).alias("gaps"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("hits"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.measured)).alias("measured"),
    )
    def fold(p: Column) -> Column:
        def step(a: Column, hit: Column) -> Column:
            start = a["at"] + F.length(p["gaps"][a["i"]])
            end = start + F.length(hit)
            span = F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind")
            )
            long = F.length(p["measured"][a["i"]]) >= rule.at_least
            return F.struct(
                end.alias("at"),
                (a["i"] + 1).alias("i"),
                F.when(long, F.concat(a["out"], F.array(span))).otherwise(a["out"]).alias("out"),
            )

        nothing = F.array().cast(f"array<{SPAN}>")
        first = F.struct(F.lit(0).alias("at"), F.lit(0).alias("i"), nothing.alias("out"))
        return F.aggregate(p["hits"], first, step, lambda a: a["out"])

    return F.transform(F.array(parts), fold)[0]


def find_spans(text: Column, wanted: Column, rules: tuple[Rule, ...]) -> Column:
    """All spans of the rules whose ids are in ``wanted``, by start and rule order."""
    lower = F.lower(text)
    found = []
    for rank, rule in enumerate(rules):
        needed = F.array_contains(wanted, rule.id)
        if rule.hints:
            needed = needed & F.greatest(F.lit(False), *[F.contains(lower, F.lit(h)) for h in rule.hints])
        else:
            needed = needed & text.rlike(rule.pattern)
        found.append(F.when(needed, _spans(text, rule, rank)).otherwise(F.array().cast(f"array<{SPAN}>")))
    return F.array_sort(F.concat(*found))


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.read.schema(LEDGER).parquet(folder)
    return spark.createDataFrame([], LEDGER)


def scan_history(versions: DataFrame, text: str, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find secrets in every version of every file, scanning each content once.

    ``versions`` has one row per path and version with its ``text``; ``ledger``
    is a folder shared by all executors that remembers, per content address
    (SHA-256), which rule versions have scanned it and what they found. Only
    contents not yet scanned by the current version of a rule are scanned, and
    only with those rules; their results are appended to the ledger in one
    write, so a run that fails midway leaves no half-recorded content. Findings
    then join back to every row with that content.

    Returns the input's other columns plus ``blob`` and ``spans``, an array of
    (start, rank, end, kind) with code-point positions, end exclusive. Input
    columns named ``blob`` or ``spans`` are replaced. Null texts count as
    empty; every row comes back, repeated or not, with an empty array where
    nothing was found.
    """
    spark = versions.sparkSession
    content = F.coalesce(versions[text], F.lit(""))
    ids = F.array(*[F.lit(r.id) for r in rules])
    known = _ledger(spark, ledger).select("blob", F.explode("rules").alias("rule"))
    known = known.groupBy("blob").agg(F.collect_set("rule").alias("scanned"))
    contents = versions.select(F.sha2(content, 256).alias("blob"), content.alias("t")).dropDuplicates(["blob"])
    todo = (
        contents.join(known, "blob", "left")
        .withColumn("rules", F.array_except(ids, F.coalesce("scanned", F.array().cast("array<string>"))))
        .where(F.size("rules") > 0)
    )
    todo.select("blob", "rules", find_spans(F.col("t"), F.col("rules"), rules).alias("spans")).write.mode(
        "append"
    ).parquet(ledger)
    # A content scanned by two runs at once has equal findings twice, hence the set.
    # A ledger row names the rule versions that made its spans, one for each kind.
    def is_current(span: Column) -> Column:
        return F.exists(ids, lambda i: F.array_contains("rules", i) & i.startswith(F.concat(span["kind"], F.lit("@"))))

    current = F.filter("spans", is_current)
    found = (
        _ledger(spark, ledger)
        .where(F.size("spans") > 0)
        .where(F.arrays_overlap("rules", ids))
        .select("blob", F.explode(current).alias("span"))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set("span")).alias("spans"))
    )
    others = [c for c in versions.columns if c not in (text, "blob", "spans")]
    return (
        versions.select(*others, F.sha2(content, 256).alias("blob"))
        .join(found, "blob", "left")
        .select(*others, "blob", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans"))
    )


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span, overlapping ones together, replaced by ``mask``."""

    def step(a: Column, s: Column) -> Column:
        fresh = s["start"] >= a["end"]
        piece = F.concat(F.substring(text, a["end"] + 1, s["start"] - a["end"]), F.lit(mask))
        return F.struct(
            F.when(fresh, F.concat(a["out"], F.array(piece))).otherwise(a["out"]).alias("out"),
            F.greatest(a["end"], s["end"]).alias("end"),
        )

    first = F.struct(F.array().cast("array<string>").alias("out"), F.lit(0).alias("end"))
    rest = lambda a: F.concat(F.array_join(a["out"], ""), F.substring(text, a["end"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, first, step, rest))
