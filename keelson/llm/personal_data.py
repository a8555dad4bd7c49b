"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words score them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
MIN_SCORE = 0.5


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: its pattern, the check of a match, and words that go with it.

    A pattern must find the matches of the plain definition in the comment beside it. Possessive
    repeats and a start that is tied to the run's beginning keep the search linear in the text.
    ``base`` is the score of a confirmed match without such words.
    """

    name: str
    pattern: str
    context: str
    always: bool = True
    base: float = 0.6


# Countries by the length of their account numbers.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def _account_pattern() -> str:
    """Account numbers of exactly their country's length, in groups of four or unbroken."""
    def body(length):
        fours, rest = divmod(length - 4, 4)
        return rf"(?:\x20?[A-Z0-9]{{4}}){{{fours}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else "")
    kinds = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}{body(length)}" for length, countries in IBAN_LENGTHS.items())
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{kinds})\b"


# [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
EMAIL = Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
             r"mail|contact|write to|kontakt|correo|courriel")
# [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+), parts up to 255
IP = Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\bip\b|address|server|host|login|adresse")
# [0-9]([\x20-]?[0-9])+ with 12 to 19 digits
CARD = Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
            r"card|credit|visa|master|payment|karte|tarjeta|carte")
# \+[0-9][\x20().0-9-]+[0-9] with 9 to 15 digits
PHONE = Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"phone|call|tel|mobile|fax|handy|tel[eé]fono")
# A country, two check digits and as many letters or digits as its accounts have. One code in 97 passes the check by
# chance, so words around must speak for an account.
IBAN = Kind("iban", _account_pattern(), r"iban|bank|account|konto|cuenta|compte|\bbic\b|swift", always=False, base=0.4)
KINDS = (EMAIL, IP, CARD, PHONE, IBAN)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _characters(value: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(value), F.lit(1))), lambda i: F.substring(value, i, F.lit(1)))


def passes_luhn(digits: Column) -> Column:
    """Whether a non-empty string of digits passes the Luhn check."""
    def worth(digit, place):
        doubled = (F.ascii(digit) - 48) * (1 + place % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)
    return F.aggregate(F.transform(_characters(F.reverse(digits)), worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Whether an account number without spaces leaves 1 modulo 97, its first four characters last."""
    moved = F.concat(F.substring(value, F.lit(5), F.length(value)), F.substring(value, 1, 4))
    def step(rest, character):
        code = F.ascii(character)
        return F.when(code <= 57, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)
    return F.aggregate(_characters(moved), F.lit(0), step) == 1


def _confirmed(kind: Kind, value: Column) -> Column:
    if kind is IP:
        return value.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind is CARD:
        return passes_luhn(_digits(value))
    if kind is PHONE:
        return F.length(_digits(value)).between(9, 15)
    if kind is IBAN:
        return passes_mod97(F.replace(value, F.lit(" "), F.lit("")))
    return F.lit(True)


def _located(matches: Column, gaps: Column) -> Column:
    """Code-point starts and ends of ``matches``, given the texts between them."""
    def add(so_far, pair):
        start = so_far["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))
    pairs = F.zip_with(matches, F.slice(gaps, F.lit(1), F.size(matches)),
                       lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    none = F.from_json(F.lit("[]"), "array<struct<start:int,end:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.aggregate(pairs, start, add)["spans"]


def _scored(kind: Kind, rank: int, text: Column, spans: Column) -> Column:
    """Confirmed spans with a score: the kind's base for pattern and checks, 0.3 more for words around."""
    def finding(span):
        begin = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        around = F.lower(F.substring(text, begin + 1, span["end"] - begin + CONTEXT_CHARS))
        score = F.lit(kind.base) + F.when(around.rlike(kind.context), 0.3).otherwise(0.0)
        return F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"),
                        F.lit(kind.name).alias("kind"), score.alias("score"), F.lit(kind.always).alias("always"))
    return F.transform(F.filter(spans, lambda s: _confirmed(kind, s["value"])), finding)


def find_personal_data(docs: DataFrame, text: str = "text", found: str = "found",
                       min_score: float = MIN_SCORE) -> DataFrame:
    """Add the array ``found`` of ``start, rank, end, kind, score, always`` to every document.

    Positions count code points from 0, the end excluded; spans are ordered by start, then by kind
    as listed in ``KINDS``. Matches of one kind never overlap; those of different kinds may. Kinds
    marked ``always`` keep every confirmed span, others those with at least ``min_score``. A null
    or empty text has an empty array. All other columns and all rows stay; a column that is
    already called ``found`` is replaced.
    """
    packed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    matched = packed.select("row", "body", *[
        c for k in KINDS for c in (F.regexp_extract_all("body", F.lit(k.pattern), F.lit(0)).alias(f"{k.name}_matches"),
                                   F.split("body", k.pattern, -1).alias(f"{k.name}_gaps"))])
    located = matched.select("row", "body", *[
        _located(F.col(f"{k.name}_matches"), F.col(f"{k.name}_gaps")).alias(k.name) for k in KINDS])
    scored = [_scored(k, i, F.col("body"), F.col(k.name)) for i, k in enumerate(KINDS)]
    every = F.filter(F.concat(*scored), lambda s: s["always"] | (s["score"] >= min_score))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != found]
    return located.select(*kept, F.array_sort(every).alias(found))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: Kind) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind.name)).cast("bigint")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each basic kind, their digest and the list of all spans."""
    spans = find_personal_data(docs.select("doc_id", "text"))
    basic = F.filter("found", lambda s: s["always"])
    return spans.select(
        "doc_id", *[count_kind(F.col("found"), k).alias(f"n_{k.name}") for k in KINDS if k.always],
        F.sha2(span_list(basic), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"),
        F.array_max(F.transform("found", lambda s: s["score"])).alias("top_score"))
