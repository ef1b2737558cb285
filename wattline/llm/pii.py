"""Personal data: generous candidates, judged by boosted trees, in SQL functions and Spark ML.

Strict formats are always redacted.  Personal data also comes misspelt, spaced
out or cut short, so generous patterns propose overlapping spans as well.
Gradient-boosted trees learn from the strict matches what real ones look like,
by shape and surroundings, and from candidates that are clearly something else
what they don't.  Candidates that may be either are not learned from; they are
accepted above a threshold set on held-out examples.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .spans import NO_SPANS, count_kind, find_spans, overlaps, span_list

# Strict formats.  Possessive repeats and the look-behinds keep one pass over
# the text linear; they find the same matches as the plain repeats would.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
VALID_IP = rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"
STRICT_KINDS = ("email", "ip", "card", "phone")

# Generous formats: numbers of any grouping, and addresses with a spelt-out or
# spaced sign.  They overlap the strict ones, which gives the examples to learn from.
LOOSE_NUMBER = r"[+(]?[0-9][0-9().:/\x20-]{5,}[0-9]"
LOOSE_ADDRESS = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++"
                 r"(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)*+")
CONTEXT = 24
CUES = r"(?i)\b(phone|tel|call|mobile|fax|e-?mail|mail|contact|card|visa|account|iban|address)\b"
# What is no personal data for certain: parts of longer words or keys, values of
# secrets, dates and times, versions, and a sign without a domain behind it.
WORD_BEFORE, WORD_AFTER = r"[\p{L}\p{N}_]$", r"^[\p{L}\p{N}_]"
SECRET_BEFORE = r"""(?i)(?:password|passwd|secret|token|key)["']?\x20*[:=]\x20*["']?$"""
DATE = (r"^(?:(?:19|20)[0-9]{2}([-/.])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([-/.])[0-3]?[0-9]\2(?:19|20)[0-9]{2}"
        r"|[0-2]?[0-9]:[0-5][0-9])(?![0-9])")
VERSION = r"^[0-9]{1,3}(?:\.[0-9]{1,3}){2,}$"

FEATURES = ["size", "digits", "letters", "blanks", "dots", "dashes", "brackets", "groups", "longest_group", "has_at",
            "luhn", "cue_before", "word_before", "word_after", "symbol_before", "symbol_after"]
PRECISION = 0.99


def _digits(value):
    return F.regexp_replace(value, "[^0-9]", "")


def strict_spans(text: str):
    """Matches of the strict formats that pass their checks."""
    card = F.filter(find_spans(text, CARD, "card", 2), lambda s: F.length(_digits(s["value"])).between(12, 19)
                    & F.call_function("luhn_check", _digits(s["value"])))
    phone = F.filter(find_spans(text, PHONE, "phone", 3), lambda s: F.length(_digits(s["value"])).between(9, 15))
    ip = F.filter(find_spans(text, IP, "ip", 1), lambda s: s["value"].rlike(VALID_IP))
    return F.concat(find_spans(text, EMAIL, "email", 0), ip, card, phone)


def candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: ``base`` (strict spans) and ``loose`` (generous spans with the text around them)."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    text = F.col("text")
    found = rows.select("doc_id", F.monotonically_increasing_id().alias("row"), strict_spans("text").alias("base"), F.concat(
        find_spans("text", LOOSE_ADDRESS, "address", 4), find_spans("text", LOOSE_NUMBER, "number", 5)).alias("loose"), "text")
    return found.withColumn("loose", F.transform("loose", lambda s: F.struct(
        s.alias("span"), F.substring(text, F.greatest(s["start"] + 1 - CONTEXT, F.lit(1)),
                                     F.least(s["start"], F.lit(CONTEXT))).alias("before"),
        F.substring(text, s["end"] + 1, F.lit(CONTEXT)).alias("after")))).drop("text")


def plain_form(value):
    """An address with its signs, and a number without country code: so strict
    matches show what spelt-out addresses and local numbers look like."""
    for sign, written in (("@", r"\x20?(?:@|[(\[]at[)\]])\x20?"), (".", r"\x20?[(\[]dot[)\]]\x20?"), ("", r"^\+[0-9]{1,3}\x20(?=[0-9(])")):
        value = F.regexp_replace(value, written, sign)
    return value


def something_else():
    """Whether a candidate is no personal data for certain."""
    value, before, after = F.col("span.value"), F.col("before"), F.col("after")
    number = before.rlike(WORD_BEFORE) | after.rlike(WORD_AFTER) | before.rlike(SECRET_BEFORE) | value.rlike(DATE) | (
        value.rlike(VERSION) & (F.length(_digits(value)) < 9))
    return F.when(F.col("span.kind") == "number", number).otherwise(~plain_form(value).rlike(r"@.*\."))


def with_features(loose: DataFrame) -> DataFrame:
    """Shape and surroundings of each candidate as numbers."""
    value, before, after = plain_form(F.col("span.value")), F.col("before"), F.col("after")
    digits = _digits(value)
    count = lambda keep: F.length(F.regexp_replace(value, f"[^{keep}]", ""))
    groups = F.regexp_extract_all(value, F.lit("[0-9]+"), 0)
    columns = {
        "size": F.length(value), "digits": F.length(digits), "letters": count("A-Za-z"), "blanks": count(r"\x20"),
        "dots": count("."), "dashes": count(r"\-"), "brackets": count("()"), "groups": F.size(groups),
        "longest_group": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)),
        "has_at": value.contains("@"),
        "luhn": F.coalesce(F.call_function("luhn_check", digits), F.lit(False)), "cue_before": before.rlike(CUES),
        "word_before": before.rlike(r"[\p{L}\p{N}]$"), "word_after": after.rlike(r"^[\p{L}\p{N}]"),
        "symbol_before": before.rlike(r"[^\s\p{L}\p{N}]$"), "symbol_after": after.rlike(r"^[^\s\p{L}\p{N}.,]")}
    return loose.withColumns({name: columns[name].cast("double") for name in FEATURES})


def _threshold(scored: DataFrame, precision: float) -> float:
    """Lowest score (in hundredths) from which held-out candidates reach ``precision``; over 1 when none does."""
    levels = scored.groupBy(F.floor(F.col("score") * 100).alias("level")).agg(
        F.sum("label").alias("right"), F.count("*").alias("n")).collect()  # at most 101 rows
    best, right, n = 1.01, 0.0, 0
    for x in sorted(levels, reverse=True):
        right, n = right + x["right"], n + x["n"]
        if right >= precision * n and x["level"] >= 50:
            best = x["level"] / 100
    return best


def find_personal_data(docs: DataFrame, precision: float = PRECISION, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its personal data.

    ``n_email, n_ip, n_card, n_phone`` count the strict formats and
    ``base_sha256`` is the digest of their spans; ``spans`` also holds the
    generous candidates that the trees accept, as kinds ``address`` and
    ``number``.  Of all examples three quarters are learned from and the others set
    the threshold.  A null text is empty.  Without examples of both sorts to learn
    from, only the strict spans are returned.
    """
    rows = materialize(candidates(docs, id_col, text_col), "personal_candidates")
    loose = rows.where(F.size("loose") > 0).select("row", "base", F.explode("loose").alias("x")).select("row", "base", "x.*")
    loose = materialize(with_features(loose.withColumn(
        "label", F.when(overlaps(F.col("base"), F.col("span.start"), F.col("span.end")), 1.0).when(something_else(), 0.0))).drop("base", "before", "after"),
        "personal_features")
    added = None
    if loose.where("label is not null").select("label").distinct().count() == 2:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(loose)
        draw = F.xxhash64("row", "span.start", "span.kind")
        examples = vectors.where(F.col("label").isNotNull())
        fold = F.pmod(F.shiftright(draw, 32), F.lit(4)) == 0
        model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7).fit(examples.where(~fold))
        score = lambda df: model.transform(df).withColumn("score", vector_to_array("probability")[1])
        limit = _threshold(score(examples.where(fold)), precision)
        added = (score(vectors).where(F.col("label").isNull() & (F.col("score") >= limit))
                 .groupBy("row").agg(F.collect_list("span").alias("added")))
    result = rows.join(added, "row", "left") if added is not None else rows.withColumn("added", F.expr(NO_SPANS))
    base = F.col("base")
    return result.select(
        "doc_id", *[count_kind(base, k).alias(f"n_{k}") for k in STRICT_KINDS],
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.when(F.col("added").isNull(), base).otherwise(F.concat(base, "added"))).alias("spans"))
