"""Finding credentials in every version of every document, scanning each text once.

Texts are addressed by their content.  A ledger remembers which rules have
been applied to which content, and what they found; a scan applies only what
is missing there, so a new document costs one scan, a copy none, and a new or
changed rule only its own pass.  Findings are then joined back to all
documents that hold the content.  Two scans that run at the same time may both
record a text; its findings still count once.

Rules are regular expressions; where a match lies follows from the lengths of
the matches and of the text between them.  Positions are in code points.  A
missing text counts as empty.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditshare.llm.text import whole_text

LEDGER_SCHEMA = "blob binary, rules array<string>, spans array<struct<rule:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``shortest`` code points."""

    kind: str
    pattern: str
    shortest: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """The kind and a checksum that changes with the rule."""
        return f"{self.kind}:{crc32(repr((self.pattern, self.shortest, self.group)).encode()):08x}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        shortest=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\x00-\x20/:@]++:[^\x00-\x20/:@]++@"),
)
RULES = BASE_RULES + MORE_RULES


def _matches(rule: Rule):
    """Per match: the code points before it since the last one, its own, and those of the group that counts."""
    sizes = lambda parts: F.transform(parts, lambda part: F.char_length(part))
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all("_text", pattern, F.lit(0))
    return F.when(
        F.array_contains("_pending", rule.version) & F.regexp_like("_text", pattern),
        F.arrays_zip(
            sizes(F.slice(F.split("_text", rule.pattern), 1, F.size(found))).alias("before"),
            sizes(found).alias("length"),
            sizes(F.regexp_extract_all("_text", pattern, F.lit(rule.group))).alias("counted"),
        ),
    )


def _scan(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows of texts (``blob``, ``_text``) for their ``_pending`` rules."""
    shortest = F.create_map(*[F.lit(x) for rule in rules for x in (rule.version, rule.shortest)])
    results = F.array(*[F.struct(F.lit(rule.version).alias("rule"), _matches(rule).alias("found")) for rule in rules])
    some = blobs.select("blob", F.col("_pending").alias("rules"), F.filter(results, lambda r: r["found"].isNotNull()).alias("_results"))
    each = some.select("blob", "rules", F.explode_outer("_results").alias("_result")).select(
        "blob", "rules", F.col("_result.rule").alias("rule"), F.posexplode_outer("_result.found").alias("_n", "_match")
    )
    so_far = Window.partitionBy("blob", "rule").orderBy("_n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("_match.before") + F.col("_match.length")).over(so_far).cast("int")
    spans = each.withColumn("_end", end).withColumn(
        "_span",
        F.when(
            F.col("_match.counted") >= shortest[F.col("rule")],
            F.struct("rule", (F.col("_end") - F.col("_match.length")).alias("start"), F.col("_end").alias("end")),
        ),
    )
    return spans.groupBy("blob").agg(F.first("rules").alias("rules"), F.collect_list("_span").alias("spans"))


def update_ledger(docs: DataFrame, ledger: str, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scans what the ledger folder lacks, appends it there, and returns the ledger."""
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    seen = known.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("_seen"))
    wanted = F.array(*[F.lit(rule.version) for rule in rules])
    text = whole_text(F.col(text_col))
    blobs = docs.select(F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("_text")).dropDuplicates(["blob"])
    pending = (
        blobs.join(seen, "blob", "left")
        .withColumn("_pending", F.array_except(wanted, F.coalesce("_seen", F.array().cast("array<string>"))))
        .filter(F.size("_pending") > 0)
    )
    _scan(pending, rules).write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def find_secrets(
    docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Id and ``secrets`` of each document: kind, start and end (exclusive), by start and then in the order of ``rules``."""
    ranks = F.create_map(*[F.lit(x) for k, rule in enumerate(rules) for x in (rule.version, k)])
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    found = (
        update_ledger(docs, ledger, text_col, rules)
        .select("blob", F.explode("spans").alias("_span"))
        .withColumn("_rank", ranks[F.col("_span.rule")])
        .filter("_rank is not null")
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set(F.struct("_span.start", "_rank", "_span.end"))).alias("_sorted"))
    )
    secrets = F.transform(
        F.coalesce("_sorted", F.array().cast("array<struct<start:int,_rank:int,end:int>>")),
        lambda s: F.struct(F.element_at(kinds, s["_rank"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    addressed = docs.select(F.col(id_col), F.unhex(F.sha2(whole_text(F.col(text_col)), 256)).alias("blob"))
    return addressed.join(found, "blob", "left").select(id_col, secrets.alias("secrets"))
