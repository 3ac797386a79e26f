"""Replacing personal data by pseudonyms of the same format.

Phone numbers, card numbers, social security numbers, IPv4 addresses and dates
are validated and then permuted by a keyed Feistel network over exactly the
values of their format: a card number becomes another one with a right check
digit, a date another date.  The permutation has no collisions, and the same
value becomes the same pseudonym in every document, so links stay intact without
a table of values.  E-mail addresses have no fixed format; a keyed hash names them.

Everything is a column expression: no shuffle and no Python on the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
# Country codes by the digits that follow them; these tell where a number ends, however it is grouped.
_NATIONAL = {8: "4[57]|65|852", 9: "27|3[134]|4[18]|61|351|420", 10: "1|7|44|5[27]|63|9[012]"}
# Elsewhere lengths vary: a last group that begins an address, a date or a card is not taken.
_OTHER = (r"[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){2}"
          r"(?:[ .-]?[0-9]{2,4}(?![0-9]|[./-][0-9]| [0-9]{4} [0-9]))?")
_ABROAD = "|".join((*[rf"(?:{codes})(?:[ .()-]{{0,2}}[0-9]){{{n}}}(?![0-9])" for n, codes in _NATIONAL.items()], _OTHER))
PHONE = (rf"\+(?:{_ABROAD})(?![0-9])"
         r"|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])|(?<![\w.-])[0-9]{3}-[0-9]{3}-[0-9]{4}(?![\w-])")
SOCIAL = r"(?<![\w.-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])"
DATE = (r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})"
        r"(?![\w/-]|\.[0-9])")
ADDRESS = (r"(?<![\w.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}"
           r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?![\w]|\.[0-9])")
# Groups of digits in which a card may begin with any group.  Other values end them.
_OTHER_VALUE = rf"{SOCIAL}|{DATE}|{ADDRESS}|[0-9]{{3}}-[0-9]{{3}}-[0-9]{{4}}(?![\w-])"
CARD = rf"(?<![\w.+-])[0-9](?:(?:[ -](?!{_OTHER_VALUE}))?[0-9]){{12,}}+(?![\w]|-[0-9A-Za-z_])"
CARD_DIGITS = (13, 19)
PERSONAL = "|".join((EMAIL, PHONE, SOCIAL, DATE, ADDRESS, CARD))
# Every match of PERSONAL has one of these; most texts have none and skip the search.
HINT = r"@|[0-9][0-9.][0-9./-]|\.[0-9]\.[0-9]|[0-9] [0-9]|[0-9]-[0-9]"

# Dates from FIRST_DAY on, for 382 * 382 days (until July 2099), are permuted among themselves.
FIRST_DAY, DAY_HALF = "1700-01-01", 382
_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy", "dd.MM.yyyy")


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """A keyed permutation of all pairs (left, right) below the two sizes: each
    round adds a keyed hash of one half to the other."""

    def keyed(i: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), i, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")

    def step(halves: Column, i: Column) -> Column:
        a, b = halves["a"], halves["b"]
        return F.when(i % 2 == 0, F.struct(((a + keyed(i, b)) % left_size).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), ((b + keyed(i, a)) % right_size).alias("b")))

    start = F.struct(left.cast("bigint").alias("a"), right.cast("bigint").alias("b"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, step)


def _power_of_ten(digits: Column) -> Column:
    return F.rpad(F.lit("1"), digits + 1, "0").cast("bigint")


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    moved = feistel(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), _power_of_ten(half),
                    _power_of_ten(rest), key, kind)
    # one pass over a single-element array names the result, so that it is computed once
    return F.transform(F.array(moved), lambda m: F.concat(F.lpad(m["a"].cast("string"), half, "0"),
                                                          F.lpad(m["b"].cast("string"), rest, "0")))[0]


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum; the last digit counts once, the one before it twice, and so on."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 0, digit).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _fill(mask: Column, digits: Column) -> Column:
    """``mask`` with its digits replaced, in order, by ``digits``."""
    def character(i: Column) -> Column:
        own = F.substr(mask, i, F.lit(1))
        return F.when(own.between("0", "9"), F.substr(digits, F.length(_only_digits(F.substr(mask, F.lit(1), i))), F.lit(1))
                      ).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(mask)), character), "")


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _phone(value: Column, key: str) -> Column:
    """The country code stays."""
    code = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[ .(-])|^\+[0-9]", 0)
    rest = F.substr(value, F.length(code) + 1)
    return F.concat(code, _named(permute_digits(_only_digits(rest), key, "phone"), lambda d: _fill(rest, d)))


def _cards(value: Column, key: str) -> Column:
    """Every card number among groups of digits: from the first group on, the shortest
    row of groups with a right check digit is replaced by another card number."""
    low, high = CARD_DIGITS

    def replace_all(groups: Column) -> Column:
        def text(start: Column, count: Column) -> Column:
            return F.array_join(F.slice(groups, start, count), "")

        def is_card(start: Column, count: Column) -> Column:
            digits = _only_digits(text(start, count))
            return F.when(F.length(digits).between(low, high), luhn_sum(digits) % 10 == 0).otherwise(False)

        def look(state: Column, at: Column) -> Column:
            counts = F.filter(F.sequence(F.lit(1), F.least(F.lit(high), F.size(groups) - at + 1)), lambda n: is_card(at, n))
            return F.when(at < state["next"], state).otherwise(_named(F.get(counts, F.lit(0)), lambda n: F.when(n.isNull(), state).otherwise(
                F.struct(F.concat(state["done"], text(state["next"], at - state["next"]), _card_number(text(at, n), key)).alias("done"),
                         (at + n).alias("next")))))

        start = F.struct(F.lit("").alias("done"), F.lit(1).alias("next"))
        return F.aggregate(F.sequence(F.lit(1), F.size(groups)), start, look,
                           lambda state: F.concat(state["done"], text(state["next"], F.size(groups))))

    return _named(F.regexp_extract_all(value, F.lit("[0-9]+[ -]?"), F.lit(0)), replace_all)


def _card_number(value: Column, key: str) -> Column:
    """Another card number; its check digit is made to fit."""
    digits = _only_digits(value)

    def checked(body: Column) -> Column:
        return F.concat(body, ((10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10).cast("string"))

    moved = _named(permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card"), checked)
    return _named(moved, lambda d: _fill(value, d))


def _social(value: Column, key: str) -> Column:
    """Area numbers run from 001 to 899 without 666, groups from 01, serials from 0001."""
    area, group, serial = (F.substring(value, start, size).cast("int") for start, size in ((1, 3), (5, 2), (8, 4)))
    moved = feistel(area - 1 - (area > 666).cast("int"), (group - 1) * 9999 + serial - 1, F.lit(898), F.lit(99 * 9999), key, "social")
    return _named(moved, lambda m: F.concat_ws(
        "-", F.lpad((m["a"] + 1 + (m["a"] >= 665).cast("int")).cast("string"), 3, "0"),
        F.lpad((F.floor(m["b"] / 9999) + 1).cast("string"), 2, "0"), F.lpad((m["b"] % 9999 + 1).cast("string"), 4, "0")))


def _date(value: Column, key: str) -> Column:
    """Dates of the calendar within the permuted range; day before month where both read."""
    result = value
    for pattern in reversed(_DATE_FORMATS):
        day = F.try_to_timestamp(value, F.lit(pattern)).cast("date")
        number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
        size = F.lit(DAY_HALF)
        moved = feistel(F.floor(number / DAY_HALF), number % DAY_HALF, size, size, key, "date")
        text = _named(moved, lambda m: F.date_format(
            F.date_add(F.lit(FIRST_DAY).cast("date"), (m["a"] * DAY_HALF + m["b"]).cast("int")), pattern))
        shape = "^" + pattern.replace(".", r"\.").translate(str.maketrans({c: "[0-9]" for c in "yMd"})) + "$"
        result = F.when(value.rlike(shape) & number.between(0, DAY_HALF * DAY_HALF - 1), text).otherwise(result)
    return result


def _address(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    moved = feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], F.lit(65536), F.lit(65536), key, "address")
    return _named(moved, lambda m: F.concat_ws(".", *[F.floor(m[h] / 256) if high else m[h] % 256
                                                      for h in "ab" for high in (True, False)]))


def _email(value: Column, key: str) -> Column:
    name = F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(value)), 256)
    return F.concat(F.lit("p"), F.substring(name, 1, 16), F.lit("@mail.invalid"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one string found by PERSONAL; the string itself if it isn't valid."""
    def is_a(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    return (F.when(value.contains("@"), _email(value, key))
            .when(is_a(ADDRESS), _address(value, key))
            .when(is_a(DATE), _date(value, key))
            .when(is_a(SOCIAL), _social(value, key))
            .when(is_a(PHONE), _phone(value, key))
            .otherwise(_cards(value, key)))


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_pseudonyms``, the
    number of replaced strings.  Null stays null, with 0."""
    found = docs.withColumn("_found", F.when(
        F.col(text).rlike(HINT), F.regexp_extract_all(text, F.lit(PERSONAL), 0)).otherwise(F.array().cast("array<string>")))
    named = found.withColumn("_new", F.transform("_found", lambda m: pseudonym(m, key)))
    between = F.split(text, PERSONAL, -1)
    joined = F.concat(F.array_join(F.zip_with(between, "_new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""))
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    return named.withColumns({text: F.when(F.size("_found") > 0, joined).otherwise(F.col(text)),
                              "n_pseudonyms": F.coalesce(F.greatest(changed, F.lit(0)), F.lit(0))}).drop("_found", "_new")
