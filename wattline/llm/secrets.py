"""Secret scan with corpus-wide ownership frequency, in SQL functions only.

Formats alone can't tell a live credential from the example key of a manual
that everybody has copied.  The corpus can: the hash of every candidate is
counted over distinct repositories and owners.  A value that only one owner (or
very few) holds looks live; one spread over many owners, or over very many
repositories of a single owner, is an example.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .spans import count_kind, find_spans, overlaps, span_list

# Formats that are always reported.
ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
# Any long run of key characters is a candidate; it counts only when mixed.
OPAQUE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
LEAST_VALUE = 6
# Values held by at least this many owners are widely copied examples.
COPIED_OWNERS = 3
# So are values in at least this many repositories, whoever owns them.
COPIED_REPOSITORIES = 100


def _value(span):
    """The secret itself: for an assignment what stands right of the sign."""
    return F.when(span["kind"] == "assign", F.regexp_extract(span["value"], f"^{ASSIGNMENT}$", 2)).otherwise(span["value"])


def _mixed(value):
    return value.rlike("[0-9]") & value.rlike("[A-Z]") & value.rlike("[a-z]")


def candidates(docs: DataFrame, repository: str, owner: str, id_col: str, text_col: str) -> DataFrame:
    """Per row: ``base`` spans of the known formats and ``opaque`` spans outside them."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(repository).cast("string").alias("repository"),
                       F.col(owner).cast("string").alias("owner"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select(
        "doc_id", "repository", "owner", F.monotonically_increasing_id().alias("row"),
        F.concat(F.filter(find_spans("text", ASSIGNMENT, "assign", 0), lambda s: F.length(_value(s)) >= LEAST_VALUE),
                 find_spans("text", ACCESS_KEY, "access", 1), find_spans("text", HEX, "hex", 2)).alias("base"),
        F.filter(find_spans("text", OPAQUE, "opaque", 3), lambda s: _mixed(s["value"])).alias("opaque"))
    return rows.withColumn("opaque", F.filter("opaque", lambda s: ~overlaps(F.col("base"), s["start"], s["end"])))


def ownership(found: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each candidate hash.  Copies within
    an owner collapse first, so a value copied everywhere costs one row per owner."""
    held = found.groupBy("hash", "owner", "repository").agg(F.count("*").alias("copies"))
    by_owner = held.groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
    return by_owner.groupBy("hash").agg(F.sum("repositories").alias("n_repositories"), F.count("*").alias("n_owners"))


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", copied_owners: int = COPIED_OWNERS,
                 copied_repositories: int = COPIED_REPOSITORIES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its secrets.

    ``n_assign, n_access, n_hex`` count the known formats and ``base_sha256``
    is the digest of their spans; ``spans`` also holds opaque values that look
    live because fewer than ``copied_owners`` owners and ``copied_repositories``
    repositories hold them.  ``n_live`` and ``n_copied`` split all candidates by
    that frequency, and ``n_repositories`` is that of the row's most copied one.
    A null text is empty; a missing owner or repository counts as one of its own name.
    """
    rows = materialize(candidates(docs, repository, owner, id_col, text_col), "secret_candidates")
    found = (rows.where((F.size("base") > 0) | (F.size("opaque") > 0))
             .select("row", "owner", "repository", F.explode(F.concat("base", "opaque")).alias("span"))
             .withColumn("hash", F.sha2(_value(F.col("span")), 256)))
    live = (F.col("n_owners") < copied_owners) & (F.col("n_repositories") < copied_repositories)
    judged = found.join(ownership(found), "hash").groupBy("row").agg(
        F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_copied"), F.max("n_repositories").alias("n_repositories"),
        F.collect_list(F.when(live & (F.col("span.kind") == "opaque"), F.col("span"))).alias("added"))
    base, zero = F.col("base"), F.lit(0).cast("long")
    return rows.join(judged, "row", "left").select(
        "doc_id", *[count_kind(base, k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.when(F.col("added").isNull(), base).otherwise(F.concat(base, "added"))).alias("spans"),
        F.coalesce("n_live", zero).alias("n_live"), F.coalesce("n_copied", zero).alias("n_copied"),
        F.coalesce("n_repositories", zero).alias("n_repositories"))
