"""Find personal data in texts with column expressions, and mask it.

Regular expressions propose spans.  Checksums confirm card and bank account
numbers.  Numbers that many harmless texts also hold, such as local phone
numbers, count only when a fitting word stands shortly before them.
Positions are code points, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.tables import read_table

#: Least score at which a proposed span counts.
THRESHOLD = 0.7
CONTEXT_CHARS = 40

#: Matches placed together.
BLOCK = 256


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def is_card(match: Column) -> Column:
    """14 to 19 digits whose check digit is right (Luhn)."""
    return F.length(digits(match)).between(14, 19) & F.call_function("luhn_check", digits(match))


def is_account(match: Column) -> Column:
    """International bank account numbers leave 1 when divided by 97 (letters count 10 to 35)."""
    plain = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    values = F.transform(F.filter(F.split(moved, ""), lambda c: c != ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


class Kind(NamedTuple):
    """One kind of personal data.  ``context`` words shortly before a match add ``bonus`` to its score."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column] | None = None
    score: float = 1.0
    context: str = ""
    bonus: float = 0.0


# A match starts where a run of its characters starts or where the last match ended, and runs are
# taken whole; both keep the search linear in long runs.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", is_card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(digits(m)).between(10, 15)),
)
MORE_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         is_account),
    Kind("local_phone", r"(?<![0-9+().-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.\x20-])[0-9]{3}[.\x20-][0-9]{4}(?![0-9-])",
         None, 0.4, r"(?i)\b(?:phone|tel|call|fax|mobile|cell|telefon|teléfono|téléphone)", 0.4),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", None, 0.4,
         r"(?i)\b(?:ssn|social security)", 0.5),
    Kind("secret", r"(?<![A-Za-z0-9])[A-Za-z0-9_-]{16,}+", None, 0.2,
         r"(?i)(?:password|passwd|secret|token|api[_-]?key)[\x20\"':=]{1,6}\z", 0.7),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def last_chars(*parts: Column) -> Column:
    """The end of the joined parts, as long as context reaches."""
    return F.right(F.concat(*parts), F.lit(CONTEXT_CHARS))


def matches(text: Column, kind: Kind) -> Column:
    """All matches of a kind with their positions and scores, unconfirmed ones left out.

    The text between matches gives the positions; it is cut only for texts that have a match.
    Context may reach back over earlier matches, so the end of the text so far is carried along.
    Matches are placed a block at a time, so texts with very many stay cheap.
    """
    empty = F.array().cast("array<struct<start:int,end:int,match:string,score:double>>")

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        score, before = F.lit(kind.score), state["before"]
        if kind.context:
            score += F.when(last_chars(before, pair["gap"]).rlike(kind.context), kind.bonus).otherwise(0.0)
            before = last_chars(before, pair["gap"], pair["match"])
        new = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"), score.alias("score"))
        return F.struct(end.alias("at"), before.alias("before"), F.concat(state["spans"], F.array(new)).alias("spans"))

    def place_block(state: Column, block: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), state["before"].alias("before"), empty.alias("spans"))
        return let(F.aggregate(block, begin, place), lambda d: F.struct(
            d["at"].alias("at"), d["before"].alias("before"), F.concat(state["blocks"], F.array(d["spans"])).alias("blocks")))

    def place_all(found: Column) -> Column:
        pairs = F.zip_with(F.slice(F.split(text, kind.pattern, -1), 1, F.size(found)), found,
                           lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
        blocks = let(pairs, lambda p: F.transform(
            F.sequence(F.lit(1), F.size(p), F.lit(BLOCK)), lambda at: F.slice(p, at, BLOCK)))
        begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.slice(F.array(empty), 1, 0).alias("blocks"))
        return F.aggregate(blocks, begin, place_block, lambda state: F.flatten(state["blocks"]))

    found = let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
                lambda m: F.when(F.size(m) > 0, place_all(m)).otherwise(empty))
    return F.filter(found, lambda s: (s["score"] >= THRESHOLD) & (kind.confirm(s["match"]) if kind.confirm else True))


def spans(text: Column, kinds: tuple[Kind, ...], first: int = 0) -> Column:
    """Spans of several kinds by start, then kind as listed, then end."""
    def tagged(kind: Kind, n: int) -> Column:
        return F.transform(matches(text, kind), lambda s: F.struct(
            s["start"].alias("start"), F.lit(n).alias("n"), s["end"].alias("end"), F.lit(kind.name).alias("kind")))

    return F.array_sort(F.concat(*(tagged(kind, n) for n, kind in enumerate(kinds, first))))


def find_personal_data(df: DataFrame, text_column: str, found: str = "personal_data") -> DataFrame:
    """Add a column of two lists: ``main`` has the spans of the main kinds, ``more`` those of the
    further kinds that overlap none of them.

    Null and empty texts have no spans.  Rows and other columns stay as they are.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))

    def without_overlaps(main: Column) -> Column:
        apart = F.filter(spans(text, MORE_KINDS, len(KINDS)), lambda s: ~F.exists(
            main, lambda m: (m["start"] < s["end"]) & (s["start"] < m["end"])))
        return F.struct(main.alias("main"), apart.alias("more"))

    # One expression binds each list of spans once; separate columns could be computed anew inside the lambdas.
    return df.withColumn(found, let(spans(text, KINDS), without_overlaps))


def listing(found: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def all_spans(found: str) -> Column:
    return F.array_sort(F.concat(F.col(found)["main"], F.col(found)["more"]))


def mask(text: Column, found: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    def step(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        fresh = s["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(state["parts"], F.array(before, F.concat(F.lit("<"), s["kind"], F.lit(">")))))
                        .otherwise(state["parts"]).cast("array<string>").alias("parts"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(found) == 0, text).otherwise(F.aggregate(found, begin, step, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))))


def mask_documents(docs: DataFrame) -> DataFrame:
    """All documents with their personal data masked and their length brought up to date.

    All other columns stay, whatever their names.
    """
    found = find_personal_data(docs.select(F.struct("*").alias("row"), "text"), "text")
    masked = found.select("row", mask(F.col("text"), all_spans("personal_data")).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return masked.select(*(changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"), "text")
    main = F.col("personal_data")["main"]

    def count(kind: Kind) -> Column:
        return F.size(F.filter(main, lambda s: s["kind"] == kind.name)).cast("long").alias(f"n_{kind.name}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listing(main), 256).alias("base_sha256"),
                        listing(all_spans("personal_data")).alias("spans"))
