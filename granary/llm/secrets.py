"""Secret scans that look at each text once per rule version, whatever the number of places it stands in.

Texts are addressed by their content.  A ledger remembers which (text, rule
version) pairs were scanned and what was found; a run scans the new pairs only
and joins the findings back to every row that holds the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from granary.session import path_exists, stage_table


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose leftmost matches count if group ``group`` has at least ``least`` characters.

    Raise ``version`` when the rule changes: texts are then scanned anew for it.
    """

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1


RULES = (
    SecretRule(
        "assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12
    ),
    # In these two a shorter match can't hide a longer one, so the pattern itself asks for the length.
    SecretRule("access", "AKIA[A-Z0-9]{14,}", 0, 18),
    SecretRule("hex", "[0-9a-f]{16,}", 0, 16),
)


def _matches(text: Column, rule: SecretRule) -> Column:
    """The matches in order: characters before each since the last one, its length, and that of its value."""
    pattern = F.lit(rule.pattern)
    between = F.split(text, rule.pattern, -1)
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    return F.transform(
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda match, i: F.struct(
            i.alias("nth"),
            F.length(F.get(between, i)).alias("before"),
            F.length(match).alias("length"),
            F.length(F.get(values, i)).alias("value_length"),
        ),
    )


def find_spans(texts: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Where secrets stand in each text: ``blob, kind, version, start, end`` (characters, end exclusive).

    ``texts`` has ``blob`` (unique), ``text`` and ``seen``: the ``kind:version``
    of the rules that need no scan.
    """
    found = [
        F.when(
            ~F.array_contains("seen", f"{r.kind}:{r.version}") & F.col("text").rlike(r.pattern),
            F.struct(
                F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), F.lit(r.least).alias("least"), _matches(F.col("text"), r).alias("matches")
            ),
        )
        for r in rules
    ]
    rows = texts.select("blob", F.explode(F.array_compact(F.array(*found))).alias("r"))
    rows = rows.select("blob", "r.kind", "r.version", "r.least", F.inline("r.matches"))
    end = F.sum(F.col("before") + F.col("length")).over(Window.partitionBy("blob", "kind").orderBy("nth"))
    return (
        rows.withColumn("end", end)
        .where("value_length >= least")
        .select("blob", "kind", "version", (F.col("end") - F.col("length")).alias("start"), "end")
    )


def content_address(text: Column) -> Column:
    """SHA-256 of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_history(
    docs: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Secrets in every version of every document, scanning only what the ledger doesn't know yet.

    ``docs`` has a row for each version (or place) of a text.  ``ledger`` is a
    folder on shared storage, made on the first run.  Findings are written
    before the texts are marked as scanned: a run that stops between the two is
    repeated by the next one, whose equal findings count once.

    Returns a row per input row: the id, ``blob`` (the text's address) and
    ``findings``, an array of ``(start, rank, kind, end)`` by start, then in the
    order of the rules; empty for a text without secrets.  A null text counts
    as empty; repeated rows and null ids stay; other columns are not read.
    """
    spark = docs.sparkSession
    scanned_at, found_at = f"{ledger}/scanned", f"{ledger}/findings"
    blob = content_address(F.col(text_col))
    places = stage_table(docs.select(F.col(id_col).alias("id"), blob.alias("blob")), "text-places")
    texts = docs.select(blob.alias("blob"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    pairs = F.array(*(F.lit(f"{r.kind}:{r.version}") for r in rules))
    new = places.select("blob").distinct().select("blob", F.explode(pairs).alias("rule"))
    if path_exists(spark, scanned_at):
        scanned = spark.read.parquet(scanned_at)
        seen = scanned.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        texts = texts.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
        texts = texts.where(F.size(F.array_except(pairs, "seen")) > 0)
        new = stage_table(new.join(scanned, ["blob", "rule"], "left_anti"), "new-pairs")
    else:
        texts = texts.withColumn("seen", F.array().cast("array<string>"))
    find_spans(texts, rules).write.mode("append").parquet(found_at)
    new.write.mode("append").parquet(scanned_at)

    rank = F.array_position(pairs, F.concat_ws(":", "kind", "version"))
    findings = (
        spark.read.parquet(found_at)
        .distinct()
        .withColumn("rank", rank.cast("int"))
        .where("rank > 0")
        .groupBy("blob")
        .agg(F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("findings"))
    )
    findings = stage_table(findings, "text-findings")
    return places.join(findings, "blob", "left").select(
        F.col("id").alias(id_col), "blob", F.coalesce("findings", F.array().cast(findings.schema["findings"].dataType)).alias("findings")
    )


def mask_findings(text: Column, findings: Column, mask: str = "[secret]") -> Column:
    """The text with every found span (one mask for spans that overlap) replaced."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at"))

    def step(state: Column, span: Column) -> Column:
        done, at = state.getField("done"), state.getField("at")
        between = F.substr(text, (at + 1).cast("int"), (span.getField("start") - at).cast("int"))
        return F.struct(
            F.when(span.getField("start") >= at, F.concat(done, between, F.lit(mask))).otherwise(done).alias("done"),
            F.greatest(at, span.getField("end")).alias("at"),
        )

    return F.aggregate(findings, start, step, lambda s: F.concat(s.getField("done"), F.substr(text, (s.getField("at") + 1).cast("int"))))
