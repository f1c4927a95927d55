"""Secret scan with multipart linking: credentials are often an identifier, a secret and an endpoint.

*Strong* spans are reported wherever they stand: values assigned to names such as ``password``
or ``token``, cloud access identifiers, and long hexadecimal strings. *Weak* parts - a login
name, a random-looking string, a web address - are everywhere and mean little alone. They are
reported only when a part that completes them starts within ``SCOPE`` characters:

- a login name needs a secret, and a random-looking string needs an identifier;
- an address needs either.

Parts are joined by text and stretch of ``SCOPE`` characters. Each stretch is first reduced
to its outermost parts of each role, so no pairs are listed, however many parts there are.

Only built-in expressions are used. Positions count characters (code points) from 0, ends are
exclusive. Results depend on the text alone: null and empty texts have no spans, repeated rows
give equal results, and an empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import text as tx
from clinlake.session import ensure_checkpoint_dir

SCOPE = 300


@dataclass(frozen=True)
class Kind:
    """A pattern whose first group is the value; the value needs ``least`` characters and a match of ``needs``."""

    name: str
    pattern: str
    role: str
    least: int = 1
    needs: str = ""
    weak: bool = False


KINDS = [
    Kind("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "secret", 8),
    Kind("access", r"(AKIA[A-Z0-9]+)", "identifier", 16),
    Kind("hex", r"([0-9a-f]{32,})", "secret"),
    Kind("login", r"""(?i:user(?:_?name|_?id)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""", "identifier", 3, weak=True),
    Kind("random", r"([A-Za-z0-9+/_-]{24,}={0,2})", "secret", needs=r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", weak=True),
    Kind("endpoint", r"""((?:https?|ftp|jdbc:[a-z]+|(?<![a-z])[a-z]{1,20}db|redis|amqp)://[^\s"'<>]+)""", "endpoint", 12, weak=True),
]
COMPLETED_BY = {"identifier": ["secret"], "secret": ["identifier"], "endpoint": ["identifier", "secret"]}

PART = "struct<start: int, rank: int, end: int, kind: string, role: string, weak: boolean>"
# Marks around matches and before their values; in a text they are first replaced by another control character.
MATCH, VALUE, OTHER = "\x00", "\x02", "\x01"


def _parts(text: Column, rank: int, kind: Kind) -> Column:
    """All matches of one kind, leftmost first, as an array of ``PART``.

    Matches are marked in one pass over the text, which is then cut at the marks.
    """
    marked = F.regexp_replace(text, kind.pattern, f"{MATCH}$0{VALUE}$1{MATCH}")
    whole = lambda piece: F.substring_index(piece, VALUE, 1)

    def matches(pieces: Column) -> Column:
        starts = tx.running_starts(F.transform(pieces, lambda p: F.length(whole(p))))
        placed = F.zip_with(pieces, starts, lambda p, at: F.struct(p.alias("piece"), at.alias("at")))
        # Only pieces that are matches hold the mark before the value.
        return F.filter(placed, lambda p: F.contains(p["piece"], F.lit(VALUE)) & fits(F.substring_index(p["piece"], VALUE, -1)))

    def fits(value: Column) -> Column:
        long_enough = F.length(value) >= kind.least
        return long_enough & value.rlike(kind.needs) if kind.needs else long_enough

    def part(p: Column) -> Column:
        end = p["at"] + F.length(whole(p["piece"]))
        return F.struct(p["at"], F.lit(rank), end, F.lit(kind.name), F.lit(kind.role), F.lit(kind.weak)).cast(PART)

    return F.transform(tx.let(F.split(marked, MATCH), matches), part)


def find_parts(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, parts) per document, strong and weak parts alike, in order of place."""
    plain = F.translate(F.coalesce(docs["text"], F.lit("")), MATCH + VALUE, OTHER * 2)
    every = lambda text: F.sort_array(F.concat(*[_parts(text, rank, kind) for rank, kind in enumerate(KINDS)]))
    return docs.select("doc_id", F.md5("text").alias("text_key"), tx.let(plain, every).alias("parts"))


def link_parts(found: DataFrame, scope: int = SCOPE) -> DataFrame:
    """(text_key, linked): the weak parts of every text that another part completes."""
    parts = found.select("text_key", F.explode("parts").alias("part")).distinct()
    parts = parts.select("text_key", "part", "part.role", "part.start", F.floor(F.col("part.start") / scope).alias("stretch"))
    outermost = parts.groupBy("text_key", "role", "stretch").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    completing = F.create_map(*[F.lit(x) for role, others in COMPLETED_BY.items() for x in (role, others)])
    sought = (
        parts.where("part.weak")
        .select("text_key", "part", "start", F.explode(completing[F.col("role")]).alias("role"), "stretch")
        .withColumn("stretch", F.explode(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda d: F.col("stretch") + d)))
    )
    # One of both lies on the near edge of its stretch, whichever side that is.
    near = (F.abs(F.col("first") - F.col("start")) <= scope) | (F.abs(F.col("last") - F.col("start")) <= scope)
    linked = sought.join(outermost, ["text_key", "role", "stretch"]).where(near).select("text_key", "part").distinct()
    return linked.groupBy("text_key").agg(F.collect_list("part").alias("linked"))


def secret_report(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """(doc_id, strong, reported): arrays of spans per document; ``reported`` adds linked weak parts to ``strong``."""
    ensure_checkpoint_dir(docs.sparkSession)
    found = find_parts(docs).checkpoint()
    strong = F.filter("parts", lambda p: ~p["weak"])
    linked = F.coalesce("linked", F.array().cast(f"array<{PART}>"))
    # Stored first: beside a grouping in the same stage, a text with very many copies could not be split over tasks.
    joined = found.join(link_parts(found, scope).checkpoint(), "text_key", "left")
    return joined.select("doc_id", strong.alias("strong"), F.sort_array(F.concat(strong, linked)).alias("reported"))


def _listed(parts: str) -> Column:
    return F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p["kind"], p["start"], p["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets and linked credential parts in the stored documents."""
    count = lambda kind: F.size(F.filter("strong", lambda p: p["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secret_report(tx.documents(spark, root)).select(
        "doc_id", *[count(k.name) for k in KINDS if not k.weak], F.sha2(_listed("strong"), 256).alias("base_sha256"), _listed("reported").alias("spans")
    )
