"""Find and mask personal data in texts with built-in SQL functions only.

Regular expressions propose spans, validators confirm them (value ranges, digit
counts, the Luhn sum of payment cards, the mod-97 remainder of bank accounts),
and words near a weaker candidate raise or leave its score.  Spans are counted
in code points, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, x: total + x)


def luhn(hit: Column) -> Column:
    """True where the digits pass the Luhn check: from the right, every second digit is doubled."""
    digits = F.reverse(_digits(hit))

    def term(i):
        d = F.substring(digits, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return _sum(F.transform(F.sequence(F.lit(1), F.length(digits)), term)) % 10 == 0


def _card(hit: Column) -> Column:
    return F.length(_digits(hit)).between(12, 19) & luhn(hit)


def _address(hit: Column) -> Column:
    """Each of the four parts is at most 255; a part too long for a number is larger."""
    return F.forall(F.split(hit, r"\."), lambda part: F.coalesce(F.expr("1") * part.try_cast("bigint") <= 255, F.lit(False)))


def _phone(hit: Column) -> Column:
    return F.length(_digits(hit)).between(9, 15)


def mod_97(hit: Column) -> Column:
    """True where an account number passes its check: country and check digits moved to the
    end and letters read as 10 to 35, the number leaves 1 when divided by 97."""
    plain = F.replace(hit, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def step(rest, char):
        letter = F.ascii(char) - 55
        return F.when(letter >= 10, (rest * 100 + letter) % 97).otherwise((rest * 10 + char.cast("int")) % 97)

    chars = F.transform(F.sequence(F.lit(1), F.length(moved)), lambda i: F.substring(moved, i, F.lit(1)))
    return F.length(plain).between(15, 34) & (F.aggregate(chars, F.lit(0), step) == 1)


#: Length of a bank account number by country code.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "CF CG CM DJ BI FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _account() -> str:
    """Matches the country code and check digits; group 1 looks ahead over the whole number.

    What follows a number may look like more of it, so it ends where its country says.  Numbers of
    other countries go as far as they can.
    """
    ends = [rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in ACCOUNT_LENGTHS.items()]
    known = "|".join(ACCOUNT_LENGTHS.values()).replace(" ", "|")
    other = rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}+"
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?=({'|'.join([*ends, other])})\b).{{4}}"


class Kind(NamedTuple):
    """``needs``: text without this substring has no match.  ``score`` counts once the validator
    agrees; ``context`` words nearby add 0.4.  With ``ahead``, the pattern matches so many characters
    and its group 1 is the candidate, so that a wrong candidate hides none that starts within it."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float = 1.0
    needs: str = ""
    context: str = ""
    ahead: int = 0


#: Kinds that are always reported, in the order in which equal starts are listed.
#: Possessive repeats keep matching linear and free of recursion on very long runs.
BASE = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda hit: F.lit(True), needs="@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _address, needs="."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone, needs="+"),
)
#: Kinds that need a passed check sum or a telling word nearby.
SUPPORTED = (
    Kind("iban", _account(), mod_97, score=0.9, context="iban|account|konto|compte|cuenta", ahead=4),
    Kind("secret", r"\b[0-9a-f]{32,128}+\b", lambda hit: hit.rlike("[0-9]") & hit.rlike("[a-f]"), score=0.4,
         context="token|secret|key|password|credential"),
)
#: Characters before and after a candidate in which a telling word counts.
NEARBY = 40
PAGE = 1024


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used, also for each element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, joined: Callable[[Column, Column], Column]) -> Column:
    """Each value joined with all before it.  The reach doubles each time, so many values take few passes."""
    def wider(found, step):
        return F.transform(found, lambda x, i: F.when(i >= step, joined(x, F.get(found, i - step))).otherwise(x))

    def passes(values):
        steps = F.transform(F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1), lambda k: F.pow(F.lit(2), k).cast("int"))
        return F.aggregate(steps, values, wider)

    return _once(values, passes)


def _pages(text: Column) -> Column:
    """``text`` in parts of ``PAGE`` code points, so that a passage is found without counting from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))


def _passage(pages: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end``, which may lie behind its last character."""
    def on_page(k):
        first = F.greatest(start - k * PAGE, F.lit(0))
        return F.substring(F.coalesce(F.get(pages, k), F.lit("")), first + 1, F.least(end - k * PAGE, F.lit(PAGE)) - first)

    numbers = F.sequence((start / PAGE).cast("int"), ((end - 1) / PAGE).cast("int"))
    return F.when(end > start, F.array_join(F.transform(numbers, on_page), "")).otherwise("")


def _spans_of(text: Column, kind: Kind, rank: int, threshold: float) -> Column:
    """Valid matches of one kind.  Splitting at the pattern gives the text between the matches,
    so running lengths give their places."""
    def matched(hit):
        return F.lit(kind.ahead) if kind.ahead else F.length(hit)

    def span(hit, score):
        return F.struct(hit["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
                        (hit["start"] + F.length(hit["text"])).alias("end"), score.cast("double").alias("score"))

    def with_context(hits):
        def scored(pages):
            def near(hit):
                end = hit["start"] + F.length(hit["text"]) + NEARBY
                return F.lower(_passage(pages, F.greatest(hit["start"] - NEARBY, F.lit(0)), end))

            spans = F.transform(hits, lambda hit: span(hit, kind.score + F.when(near(hit).rlike(kind.context), 0.4).otherwise(0.0)))
            return F.filter(spans, lambda s: s["score"] >= threshold).cast(SPAN)

        return F.when(F.size(hits) > 0, _once(_pages(text), scored)).otherwise(none)

    def placed(hits):
        lengths = F.zip_with(F.split(text, kind.pattern, -1), hits, lambda gap, hit: F.length(gap) + F.coalesce(matched(hit), F.lit(0)))
        ends = _running(lengths, lambda x, y: x + y)
        places = F.zip_with(hits, ends, lambda hit, end: F.struct((end - matched(hit)).alias("start"), hit.alias("text")))
        valid = F.filter(places, lambda hit: hit["text"].isNotNull() & kind.valid(hit["text"]))
        spans = _once(valid, with_context) if kind.context else F.transform(valid, lambda hit: span(hit, F.lit(kind.score))).cast(SPAN)
        return F.when(F.size(hits) > 0, spans).otherwise(none)

    none = F.array().cast(SPAN)
    spans = _once(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(int(kind.ahead > 0))), placed)
    return F.when(F.contains(text, F.lit(kind.needs)), spans).otherwise(none) if kind.needs else spans


def personal_spans(docs: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Add ``spans``: every span of personal data in ``text``, by start and kind.

    Each has start, end, kind and a score from 0 to 1.4; candidates of the supported kinds
    need ``threshold``.  A null or empty text has none.  Other columns are kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs
    names = []
    for rank, kind in enumerate(BASE + SUPPORTED):
        names.append(f"_spans_{kind.name}")
        found = found.withColumn(names[-1], _spans_of(text, kind, rank, threshold))
    return found.withColumn("spans", F.array_sort(F.concat(*names))).drop(*names)


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Replace each span of ``text`` by its kind in angle brackets, as in ``<email>``.

    Overlapping spans become one, named after the first.  Texts without spans, nulls included,
    stay as they are; the other columns are kept.
    """
    spans, text = F.col("spans"), F.col("text")

    def masked(pages):
        def joined(ends):
            def part(span, i):
                before = F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
                return F.when(span["start"] >= before, F.concat(_passage(pages, before, span["start"]), F.lit("<"), span["kind"], F.lit(">"))).otherwise("")

            return F.concat(F.array_join(F.transform(spans, part), ""), _passage(pages, F.element_at(ends, -1), F.length(text)))

        return _once(_running(F.transform(spans, lambda s: s["end"]), F.greatest), joined)

    return personal_spans(docs, threshold).withColumn(
        "text", F.when(F.size(spans) > 0, _once(_pages(text), masked)).otherwise(text)).drop("spans")
