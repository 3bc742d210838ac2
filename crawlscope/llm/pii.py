"""Find personal data in texts by patterns, checksums and nearby words.

Regular expressions propose spans, validators confirm them (the Luhn digit of
cards, the mod-97 remainder of bank accounts, the value range of addresses),
and context words close by raise a span's score. Digits that only look like a
telephone number count as one only where such a word says so. Everything is built from
Spark's own functions and works on the row it stands in: no shuffle, no
Python.

The patterns are written so that a search never tries the same run of
characters twice, which keeps very long texts linear.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.expressions import let, set_aside

CONTEXT = 40  # characters looked at on either side of a span
BLOCK = 256


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. `core` kinds are reported whatever their score."""

    name: str
    pattern: str
    needs: str  # a plain text or cheap pattern without which the search is skipped
    valid: Callable[[Column], Column]
    context: str
    core: bool = True
    score: float = 0.6  # of a valid match; a context word close by adds 0.4


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod_97(value: Column) -> Column:
    """ISO 7064 remainder of a bank account number whose first four characters are moved to its end."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))

    def step(remainder: Column, char: Column) -> Column:
        code = F.ascii(char)
        digit = F.when(code >= 65, code - 55).otherwise(code - 48)
        return (remainder * F.when(code >= 65, 100).otherwise(10) + digit) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(step(r, c)))


MAIL_CHAR = "[A-Za-z0-9._%+-]"
SECRET = "(?:password|passwd|secret|token|apikey)"
ASSIGNED = r"""["']?+[ \t]*+[=:][ \t]*+"""  # as in token=, token = and "token":
VALUE = "[A-Za-z0-9+/_-]{12,}+"
KINDS = (
    Kind(
        "email",
        rf"(?:\G|(?<!{MAIL_CHAR})){MAIL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda v: F.lit(True),
        r"(?i)\b(?:e-?mail|contact|write|correo|courriel|kontakt)",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "[0-9][.][0-9]",
        lambda v: F.forall(F.split(v, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255),
        r"(?i)\b(?:ip|address|host|server|login)",
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![ -]?[0-9])",
        "[0-9]",
        lambda v: F.call_function("luhn_check", _digits(v)),
        r"(?i)\b(?:card|visa|credit|carte|karte|tarjeta)",
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+",
        lambda v: F.length(_digits(v)).between(10, 15),
        r"(?i)\b(?:phone|call|tel|mobile|fax)",
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        "[A-Z]{2}[0-9]{2}",
        lambda v: _mod_97(v) == 1,
        r"(?i)\b(?:iban|account|konto|compte|cuenta|bank)",
        core=False,
    ),
    Kind(
        "local_phone",
        r"(?<![A-Za-z0-9+(])(?<![0-9][ .-])\(?[0-9]{2,5}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![A-Za-z0-9])(?![ .-][0-9])",
        "[0-9][ .)-]{1,2}[0-9]{3}",
        lambda v: F.length(_digits(v)).between(9, 12),
        r"(?i)\b(?:phone|call|tel|mobile|fax|ring|dial)",
        core=False,
        score=0.3,
    ),
    Kind(
        "credential",
        rf"(?i)(?<![A-Z0-9])(?:AKIA[A-Z0-9]{{16}}(?![A-Z0-9])|[A-Z0-9]*+(?<={SECRET}){ASSIGNED}(?:\"{VALUE}\"?|'{VALUE}'?|{VALUE}))",
        f"(?i)AKIA|{SECRET}{ASSIGNED}",
        lambda v: v.rlike("[0-9]"),
        r"(?i)\b(?:password|secret|key|login|token)",
        core=False,
    ),
)


def starts(lengths: Column) -> Column:
    """Sum of all earlier elements, for each element of an array of lengths.

    Sums run within blocks and then over blocks, so an array of n elements
    costs far less than the n * n copies of a single running array.
    """

    def scan(values: Column) -> Column:
        return F.aggregate(
            values, F.array(F.lit(0).cast("long")), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x))
        )

    blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(BLOCK)), lambda i: F.slice(lengths, i, BLOCK))
    inner = F.transform(blocks, scan)
    outer = scan(F.transform(inner, lambda sums: F.element_at(sums, -1)))
    shifted = F.zip_with(
        inner, F.slice(outer, 1, F.size(outer) - 1), lambda sums, base: F.transform(F.slice(sums, 1, F.size(sums) - 1), lambda x: x + base)
    )
    return F.flatten(shifted)


def _with_matches(docs: DataFrame, text: str, kinds: tuple[Kind, ...]) -> DataFrame:
    """Per kind the matches, and the texts before, between and after them."""
    none = F.array().cast("array<string>")
    found, between = {}, {}
    for kind in kinds:
        needed = F.col(text).contains(kind.needs) if len(kind.needs) == 1 else F.col(text).rlike(kind.needs)
        found[f"_{kind.name}"] = F.when(needed, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))).otherwise(none)
    for kind in kinds:
        between[f"_{kind.name}_gaps"] = F.when(F.size(f"_{kind.name}") > 0, F.split(text, kind.pattern, -1)).otherwise(none)
    return docs.withColumns(found).withColumns(between)


def _score(kind: Kind, gaps: Column, i: Column) -> Column:
    """Score of the match number `i` of a text, by what stands on either side of it."""
    near = F.concat(F.right(F.get(gaps, i), F.lit(CONTEXT)), F.lit(" "), F.left(F.get(gaps, i + 1), F.lit(CONTEXT)))
    return F.lit(kind.score) + F.when(near.rlike(kind.context), 0.4).otherwise(0.0)


def find_personal_data(
    docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS, least_score: float = 0.5
) -> DataFrame:
    """Add `spans`: an array of (start, rank, stop, kind, value, score), in order of start, then kind.

    Positions count code points; `stop` is exclusive. Matches of one kind do
    not overlap; different kinds may. Core kinds (email, ip, card, phone) are
    reported whenever they are valid; the others need `least_score`. A valid
    match has its kind's score, and 0.4 more with a context word close by. NULL
    and empty texts have no spans. A column of `docs` named `spans` is replaced.
    """
    others = docs.drop("spans").columns
    staged = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("_doc"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    staged = _with_matches(staged, "_text", kinds)

    def spans(rank: int, kind: Kind) -> Column:
        values, gaps = F.col(f"_{kind.name}"), F.col(f"_{kind.name}_gaps")
        # Each length is that of a gap and the match before it.
        lengths = F.zip_with(F.concat(F.array(F.lit("")), values), gaps, lambda v, gap: (F.length(v) + F.length(gap)).cast("long"))

        def span(value: Column, i: Column, at: Column) -> Column:
            # A match begins where its gap ends.
            start = F.get(at, i + 1)
            return F.struct(
                start.alias("start"),
                F.lit(rank).alias("rank"),
                (start + F.length(value)).alias("stop"),
                F.lit(kind.name).alias("kind"),
                value.alias("value"),
                _score(kind, gaps, i).alias("score"),
            )

        found = let(starts(lengths), lambda at: F.transform(values, lambda value, i: span(value, i, at)))
        confirmed = F.filter(F.when(F.size(values) > 0, found).otherwise(F.slice(found, 1, 0)), lambda s: kind.valid(s.value))
        return confirmed if kind.core else F.filter(confirmed, lambda s: s.score >= least_score)

    merged = F.sort_array(F.concat(*[spans(rank, kind) for rank, kind in enumerate(kinds)]))
    return staged.withColumn("spans", merged).select("_doc.*", "spans")


def mask_personal_data(
    docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS, least_score: float = 0.5
) -> DataFrame:
    """`docs` with all that `find_personal_data` reports replaced by its kind in brackets, such as `[email]`.

    Kinds are masked one after the other, so overlapping spans end up masked
    once. Those that depend on context come first, while it is unchanged. NULL
    texts stay NULL; texts without personal data stay as they are.
    """
    docs, names = set_aside(docs, *[f"_{kind.name}{end}" for kind in kinds for end in ("", "_gaps")])
    for kind in sorted(kinds, key=lambda kind: kind.core or kind.score >= least_score):
        found, name = _with_matches(docs, f"`{text}`", (kind,)), f"_{kind.name}"

        def put(value: Column, i: Column) -> Column:
            counts = kind.valid(value)
            if not kind.core and kind.score < least_score:
                counts = counts & (_score(kind, F.col(f"{name}_gaps"), i) >= least_score)
            return F.when(counts, F.lit(f"[{kind.name}]")).otherwise(value)

        pieces = F.zip_with(f"{name}_gaps", F.transform(name, put), lambda gap, v: F.array(gap, F.coalesce(v, F.lit(""))))
        rebuilt = F.array_join(F.flatten(pieces), "")
        docs = found.withColumn(text, F.when(F.size(name) > 0, rebuilt).otherwise(F.col(f"`{text}`"))).drop(name, f"{name}_gaps")
    return docs.withColumnsRenamed(names)
