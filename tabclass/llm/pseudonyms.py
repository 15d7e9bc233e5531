"""Replace personal numbers, dates and addresses in texts by keyed pseudonyms of the same format.

A value that passes its format's checks becomes a number, which a keyed Feistel
network permutes within all numbers of that format.  Equal values get equal
pseudonyms in every document, different values different ones, and who holds the key
can undo it with ``reverse=True``.

    card     13 to 19 digits with a right check digit, also in groups; a new check digit follows from the others
    phone    + and a country code, which stays, or ten digits in groups of 3, 3 and 4
    social   ddd-dd-dddd in the ranges that are issued
    ip       four numbers from 0 to 255
    date     yyyy-mm-dd or dd/mm/yyyy, real days from 1900-01-01 to 2099-08-04; also mm/dd/yyyy and days or months
             of one digit, which keep their form, years 1900 to 2099 (days 29 to 31 keep day and month)
    email    its name becomes a keyed digest (not reversible), its domain stays

Defined results: a null text stays null and an empty one empty; values that fail their checks
stay as they are; repeated rows are treated alike; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.common import read_documents

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_NEXT = r"(?:[ .()-]{0,2}[0-9])"
# Country codes by the most digits that follow them, so that a phone doesn't take in a number behind it.
LONGEST_NUMBER = {
    8: "45|47|65|852",
    9: "27|31|32|33|34|36|40|41|46|48|51|56|61|66|351|353|380|420|971|972",
    10: "20|30|39|44|52|54|57|58|60|63|64|81|82|84|90|91|92|358",
    11: "49|55|62|86",
}
_ABROAD = "|".join(f"(?:{codes}){_NEXT}{{7,{digits}}}(?![0-9])" for digits, codes in LONGEST_NUMBER.items())
WORLD_PHONE = rf"\+(?:[17]{_NEXT}{{10}}|{_ABROAD}|[02-689]{_NEXT}{{7,14}})(?![0-9])"
LOCAL_PHONE = r"(?<![0-9.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![.-]?[0-9])"
IP = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])"
ISO_DATE = r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?!-?[0-9])"
SLASH_DATE = r"(?<![0-9/])[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}(?!/?[0-9])"
CARD = r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}(?:[ .-][0-9]{1,3})?|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{4,5})(?![0-9])"
ANY = "|".join([EMAIL, WORLD_PHONE, LOCAL_PHONE, IP, SOCIAL, ISO_DATE, SLASH_DATE, CARD])

ROUNDS = 8
FIRST_DAY = "1900-01-01"
_DATE_SIDE = 270  # 270 * 270 days from FIRST_DAY on are permuted


def feistel(left: Column, right: Column, a: Column, b: Column, key: str, kind: str, reverse: bool) -> Column:
    """Permute the pair (left < a, right < b) by a hash of ``key``, ``kind`` and the round."""
    def step(state: Column, n: Column) -> Column:
        even = n % 2 == 0
        changed, other = F.when(even, state["l"]).otherwise(state["r"]), F.when(even, state["r"]).otherwise(state["l"])
        size = F.when(even, a).otherwise(b)
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), n.cast("string"), other.cast("string")), 256)
        move = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint") % size
        new = F.pmod(changed - move if reverse else changed + move, size)
        return F.struct(F.when(even, new).otherwise(state["l"]).alias("l"), F.when(even, state["r"]).otherwise(new).alias("r"))

    order = F.sequence(F.lit(ROUNDS - 1), F.lit(0)) if reverse else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(order, F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r")), step)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _with_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits`` in turn; all other characters stay."""
    def character(at: Column, new: Column) -> Column:
        old = F.substring(value, at, F.lit(1))
        place = F.length(_digits(F.substring(value, F.lit(1), at)))
        return F.when(old.between("0", "9"), F.substring(new, place, F.lit(1))).otherwise(old)

    places = F.sequence(F.lit(1), F.length(value))
    return F.transform(F.array(digits), lambda new: F.when(F.length(new) == F.length(value), new).otherwise(
        F.array_join(F.transform(places, lambda at: character(at, new)), "")))[0]


def _padded(number: Column, width: Column) -> Column:
    text = number.cast("string")
    return F.concat(F.repeat(F.lit("0"), width - F.length(text)), text)


def _permuted_digits(digits: Column, key: str, kind: str, reverse: bool) -> Column:
    """``digits`` permuted within all digit strings of their length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    ten = lambda width: F.rpad(F.lit("1"), width + 1, "0").cast("bigint")
    pair = feistel(F.substring(digits, F.lit(1), half).cast("bigint"), F.substring(digits, half + 1, n - half).cast("bigint"),
                   ten(half), ten(n - half), key, kind, reverse)
    return F.transform(F.array(pair), lambda p: F.concat(_padded(p["l"], half), _padded(p["r"], n - half)))[0]


def _weighed(digits: Column) -> Column:
    """Sum of the digits, every second one from the last on doubled and reduced by 9 above 9."""
    places = F.sequence(F.lit(1), F.length(digits))
    def add(total: Column, place: Column) -> Column:
        d = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))
    return F.aggregate(places, F.lit(0), add)


def _card(value: Column, key: str, reverse: bool) -> Column:
    digits = _digits(value)
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    check = lambda digits: F.pmod(-_weighed(digits), F.lit(10)).cast("string")
    new = F.transform(F.array(_permuted_digits(body, key, "card", reverse)), lambda d: F.concat(d, check(d)))[0]
    return F.when(F.substring(value, -1, 1) == check(body), _with_digits(value, new)).otherwise(value)


def _phone(value: Column, key: str, reverse: bool) -> Column:
    # A country code ends at a separator; without one, two digits stay, or the 1 of North America.
    code = F.regexp_extract(value, r"^\+(1|[0-9]{1,3}(?=[ .()-])|[0-9]{2})", 1)
    own = F.substring(_digits(value), F.length(code) + 1, F.lit(15))
    return _with_digits(value, F.concat(code, _permuted_digits(own, key, "phone", reverse)))


def _ip(value: Column, key: str, reverse: bool) -> Column:
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("bigint"))
    pair = feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], F.lit(65_536), F.lit(65_536), key, "ip", reverse)
    halves = lambda n: F.concat_ws(".", F.floor(n / 256).cast("string"), (n % 256).cast("string"))
    new = F.transform(F.array(pair), lambda p: F.concat_ws(".", halves(p["l"]), halves(p["r"])))[0]
    return F.when(F.forall(part, lambda x: x < 256), new).otherwise(value)


def _social(value: Column, key: str, reverse: bool) -> Column:
    """Areas 001 to 899 without 666, groups 01 to 99, serials 0001 to 9999."""
    area, group, serial = (F.substring(value, *at).cast("bigint") for at in ((1, 3), (5, 2), (8, 4)))
    issued = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    place = area - 1 - (area > 666).cast("int")
    pair = feistel(place * 99 + group - 1, serial - 1, F.lit(898 * 99), F.lit(9_999), key, "social", reverse)

    def written(p: Column) -> Column:
        at = F.floor(p["l"] / 99)
        return F.concat_ws("-", _padded(at + 1 + (at >= 665).cast("int"), F.lit(3)), _padded(p["l"] % 99 + 1, F.lit(2)),
                           _padded(p["r"] + 1, F.lit(4)))

    return F.when(issued, F.transform(F.array(pair), written)[0]).otherwise(value)


def _date(value: Column, form: str, key: str, reverse: bool) -> Column:
    day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    pair = feistel(F.floor(day / _DATE_SIDE), day % _DATE_SIDE, F.lit(_DATE_SIDE), F.lit(_DATE_SIDE), key, "date", reverse)
    new = F.transform(F.array(pair), lambda p: F.date_format(
        F.date_add(F.lit(FIRST_DAY).cast("date"), (p["l"] * _DATE_SIDE + p["r"]).cast("int")), form))[0]
    return F.when(day.between(0, _DATE_SIDE**2 - 1), new).otherwise(value)


def _slash_date(value: Column, key: str, reverse: bool) -> Column:
    """dd/mm/yyyy if that is a day, otherwise month first or with parts of one digit.

    The others are permuted among dates that are read in the same way: each part keeps its
    width, and one above 12 stays above 12.
    """
    first, second = (F.regexp_extract(value, "^([0-9]+)/([0-9]+)/", at) for at in (1, 2))
    a, b, year = first.cast("int"), second.cast("int"), F.substring(value, -4, 4).cast("int")
    rare = F.greatest(a, b) > 28  # not in every month
    leap = rare & (F.greatest(a, b) == 29) & (F.least(a, b) == 2)

    def places(part: Column, text: Column) -> tuple[Column, Column]:
        """The least value and the number of values that ``part`` can take."""
        return (F.when(rare, part).when(part > 12, 13).otherwise(1),
                F.when(rare, 1).when(part > 12, 16).when(F.length(text) == 1, 9).otherwise(12))

    (least_a, size_a), (least_b, size_b) = places(a, first), places(b, second)
    base, step = F.when(leap, 1904).otherwise(1900), F.when(leap, 4).otherwise(1)
    pair = feistel((year - base) / step, (a - least_a) * size_b + b - least_b, F.when(leap, 49).otherwise(200), size_a * size_b,
                   key, "slash", reverse)

    def written(p: Column) -> Column:
        return F.concat_ws("/", _padded(least_a + F.floor(p["r"] / size_b), F.length(first)),
                           _padded(least_b + p["r"] % size_b, F.length(second)), (base + step * p["l"]).cast("string"))

    day_first, month_first = (F.try_to_timestamp(value, F.lit(form)).isNotNull() for form in ("d/M/yyyy", "M/d/yyyy"))
    usual = day_first & (F.length(value) == 10)
    return (F.when(usual, _date(value, "dd/MM/yyyy", key, reverse))
            .when((day_first | month_first) & year.between(1900, 2099), F.transform(F.array(pair), written)[0]).otherwise(value))


def _email(value: Column, key: str) -> Column:
    name = F.sha2(F.concat_ws(":", F.lit(key), F.lit("email"), F.lower(value)), 256)
    return F.concat(F.lit("user-"), F.substring(name, 1, 16), F.regexp_extract(value, "@.*$", 0))


def pseudonym(value: Column, key: str, reverse: bool = False) -> Column:
    """The pseudonym of one value found by ``ANY``, or the value itself if its checks fail."""
    like = lambda pattern: F.regexp_like(value, F.lit(f"^(?:{pattern})$"))
    return (F.when(F.contains(value, F.lit("@")), value if reverse else _email(value, key))
            .when(F.startswith(value, F.lit("+")) | like(LOCAL_PHONE), _phone(value, key, reverse))
            .when(like(IP), _ip(value, key, reverse))
            .when(F.contains(value, F.lit("/")), _slash_date(value, key, reverse))
            .when(like(SOCIAL), _social(value, key, reverse))
            .when(like(ISO_DATE), _date(value, "yyyy-MM-dd", key, reverse))
            .otherwise(_card(value, key, reverse)))


def pseudonymise(docs: DataFrame, key: str, reverse: bool = False) -> DataFrame:
    """Per row: doc_id, its text with pseudonyms and how many values were replaced."""
    rows = docs.select("doc_id", docs["text"].cast("string").alias("text"))
    found = rows.withColumn("found", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    changed = found.withColumn("new", F.transform("found", lambda v: pseudonym(v, key, reverse)))
    # The gaps between the values and the new values in turn make the new text.
    gaps = F.split("text", ANY, -1)
    joined = F.array_join(F.zip_with(gaps, F.col("new"), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    count = F.size(F.filter(F.zip_with("found", "new", lambda a, b: a != b), lambda x: x))
    return changed.select("doc_id", F.when(F.size("found") > 0, joined).otherwise(F.col("text")).alias("text"),
                          F.when(F.size("found") > 0, count).otherwise(0).alias("replaced"))


def pseudonymous_documents(spark: SparkSession, tables_dir: str, key: str = "documents") -> DataFrame:
    """Every document's text with its personal values replaced; pass a secret ``key`` in production."""
    return pseudonymise(read_documents(spark, tables_dir), key)
