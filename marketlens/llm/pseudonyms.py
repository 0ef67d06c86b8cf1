"""Format-preserving pseudonyms for personal data in texts.

Values found by pattern and validated are permuted under a key by a Feistel
network within their own format: digits stay digits, letters stay letters,
separators stay where they are, card and account numbers keep right check digits, dates
and network addresses stay valid. Equal values get equal pseudonyms in every
document, however a card, account or phone number is spaced and whichever way a date is
written, so links between documents survive. All of it is built from Spark's
own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.quality_rules import let

ROUNDS = 6
_START, _END = r"(?<![\p{L}\p{N}_])", r"(?![\p{L}\p{N}_])"

# What each kind of value looks like. Alternatives are tried in this order.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "address": r"(?<![\p{L}\p{N}_]|\d\.)\d{1,3}(?:\.\d{1,3}){3}(?![\p{L}\p{N}_]|\.\d)",
    "iso_date": _START + r"(?:19|20)\d\d-\d\d-\d\d" + _END,
    "day_first_date": _START + r"[0-3]\d/[01]\d/(?:19|20)\d\d" + _END,
    "card": _START + r"(?:\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})" + _END,
    "phone": r"(?<![\p{L}\p{N}_+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}" + _END,
    "social": _START + r"\d{3}-\d\d-\d{4}" + _END,
    "secret": _START + r"(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})" + _END,
    # International account number; after the bank each group has a digit, so no following word joins it.
    "account": _START + r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?(?=[A-Z]*\d)[A-Z0-9]{4}){1,6}(?: ?(?=[A-Z]*\d)[A-Z0-9]{1,3})?" + _END,
}
# Every such value has one of these characters; most texts have none of them.
HINT = "[0-9@]"
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# Days from 1900-01-01 that dates are permuted within: up to 2100-05-01.
DAYS = (270, 271)


def _noise(key: str, kind: str, turn: Column, other: Column) -> Column:
    """64 hex digits that depend on the key, the round and the other half."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), other.cast("string")), 256)


def _number(digits: Column) -> Column:
    return F.conv(digits, 16, 10).cast("long")


def permuted_number(value: Column, left: int, right: int, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers below ``left * right``."""
    start = F.struct(F.floor(value / right).cast("long").alias("a"), F.pmod(value, F.lit(right)).cast("long").alias("b"))

    def turn(x: Column, i: Column) -> Column:
        a = F.when(i % 2 == 1, F.pmod(x["a"] + _number(F.substring(_noise(key, kind, i, x["b"]), 1, 12)), F.lit(left)))
        b = F.when(i % 2 == 0, F.pmod(x["b"] + _number(F.substring(_noise(key, kind, i, x["a"]), 1, 12)), F.lit(right)))
        return F.struct(F.coalesce(a, x["a"]).cast("long").alias("a"), F.coalesce(b, x["b"]).cast("long").alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda x: x["a"] * right + x["b"])


def _shifted(text: Column, noise: Column, letters: int) -> Column:
    """Each digit and letter moved on within its kind by two digits of noise."""
    def one(i: Column) -> Column:
        c = F.ascii(text.substr(i, F.lit(1)))
        by = _number(noise.substr(2 * F.pmod(i - 1, F.lit(32)) + 1, F.lit(2)))

        def within(first: str, size: int) -> Column:
            return F.char(F.lit(ord(first)) + F.pmod(c - ord(first) + by, F.lit(size)))

        return (F.when(c.between(48, 57), within("0", 10)).when(c.between(65, 90), within("A", letters))
                .when(c.between(97, 122), within("a", letters)).otherwise(text.substr(i, F.lit(1))))

    return F.when(F.length(text) > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), one), "")
                  ).otherwise("")


def permuted_text(text: Column, key: str, kind: str, letters: int = 26) -> Column:
    """A keyed permutation of the texts with the same pattern of digits,
    letters and other characters."""
    half = F.floor((F.length(text) + 1) / 2).cast("int")
    start = F.struct(text.substr(F.lit(1), half).alias("a"), text.substr(half + 1, F.length(text)).alias("b"))

    def turn(x: Column, i: Column) -> Column:
        a = F.when(i % 2 == 1, _shifted(x["a"], _noise(key, kind, i, x["b"]), letters)).otherwise(x["a"])
        b = F.when(i % 2 == 0, _shifted(x["b"], _noise(key, kind, i, x["a"]), letters)).otherwise(x["b"])
        return F.struct(a.alias("a"), b.alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda x: F.concat(x["a"], x["b"]))


def luhn_sum(digits: Column, doubled_from_last: int) -> Column:
    """Digit sum in which every second digit counts double, the first of them
    ``doubled_from_last`` places before the last."""
    size = F.length(digits)

    def weigh(i: Column) -> Column:
        d = digits.substr(i, F.lit(1)).cast("int")
        twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return F.when(F.pmod(size - i, F.lit(2)) == doubled_from_last, twice).otherwise(d)

    return F.aggregate(F.transform(F.sequence(F.lit(1), size), weigh), F.lit(0), lambda total, d: total + d)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _compact(value: Column) -> Column:
    return F.regexp_replace(value, " ", "")


def _spaced_like(value: Column, symbols: Column, without_separators=_digits) -> Column:
    """``value`` with all but its separators replaced, in order, by ``symbols``."""
    def one(i: Column) -> Column:
        own = value.substr(i, F.lit(1))
        return F.when(F.length(without_separators(own)) > 0, symbols.substr(
            F.length(without_separators(value.substr(F.lit(1), i))), F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), one), "")


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    valid = F.length(digits).between(13, 19) & (luhn_sum(digits, 1) % 10 == 0)

    def with_check(body: Column) -> Column:
        return F.concat(body, F.pmod(-luhn_sum(body, 0), F.lit(10)).cast("string"))

    body = permuted_text(digits.substr(F.lit(1), F.length(digits) - 1), key, "card")
    return F.when(valid, let(let(body, with_check), lambda new: _spaced_like(value, new))).otherwise(value)


def _remainder(text: Column) -> Column:
    """The remainder by 97 of digits and letters, which stand for 10 to 35."""
    def add(total: Column, i: Column) -> Column:
        c = F.ascii(text.substr(i, F.lit(1)))
        return F.pmod(F.when(c < 58, total * 10 + c - 48).otherwise(total * 100 + c - 55), F.lit(97))

    return F.aggregate(F.sequence(F.lit(1), F.length(text)), F.lit(0), add)


def _account(value: Column, key: str) -> Column:
    """Country and length stay. Where the check digits are wrong, a card number
    after the first four characters is still replaced."""
    compact = _compact(value)
    country, own = compact.substr(1, 2), compact.substr(F.lit(5), F.length(compact))
    valid = _remainder(F.concat(own, compact.substr(1, 4))) == 1

    def with_check(new: Column) -> Column:
        check = 98 - _remainder(F.concat(new, country, F.lit("00")))
        return F.concat(country, F.lpad(check.cast("string"), 2, "0"), new)

    rest = F.regexp_replace(value, "^.{4} ?", "")
    return (F.when(valid, let(let(permuted_text(own, key, "account"), with_check),
                              lambda new: _spaced_like(value, new, _compact)))
            .when(rest.rlike(f"^(?:{PATTERNS['card']})$"),
                  F.concat(value.substr(F.lit(1), F.length(value) - F.length(rest)), _card(rest, key)))
            .otherwise(value))


def _phone(value: Column, key: str) -> Column:
    prefix = F.regexp_extract(value, r"^\+\d{1,3}[ .-]?", 0)
    local = value.substr(F.length(prefix) + 1, F.length(value))
    return F.concat(prefix, let(permuted_text(_digits(local), key, "phone"), lambda new: _spaced_like(local, new)))


def _date(value: Column, key: str, form: str = "yyyy-MM-dd") -> Column:
    day = F.datediff(F.try_to_date(value, form), F.lit("1900-01-01").cast("date"))
    moved = F.date_add(F.lit("1900-01-01").cast("date"), permuted_number(day, *DAYS, key, "date").cast("int"))
    return F.when(day.isNotNull(), F.date_format(moved, form)).otherwise(value)


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, "[.]"), lambda x: x.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, x: total * 256 + x)

    def dotted(n: Column) -> Column:
        return F.array_join(F.transform(F.array(*(F.lit(s) for s in (1 << 24, 1 << 16, 1 << 8, 1))),
                                        lambda s: F.pmod(F.floor(n / s), F.lit(256)).cast("string")), ".")

    return F.when(F.forall(parts, lambda x: x < 256),
                  let(permuted_number(number, 1 << 16, 1 << 16, key, "address"), dotted)).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by ``ANY``; an invalid one stays."""
    name, at = F.substring_index(value, "@", 1), F.instr(value, "@")

    def like(kind: str) -> Column:
        return value.rlike(f"^(?:{PATTERNS[kind]})$")

    return (F.when(at > 0, F.concat(permuted_text(name, key, "email"), value.substr(at, F.length(value))))
            .when(like("address"), _address(value, key))
            .when(like("iso_date"), _date(value, key))
            .when(like("day_first_date"), _date(value, key, "dd/MM/yyyy"))
            .when(like("card"), _card(value, key))
            .when(like("phone"), _phone(value, key))
            .when(like("social"), permuted_text(value, key, "social"))
            .when(like("secret"), permuted_text(value, key, "secret", letters=6))
            .otherwise(_account(value, key)))


def pseudonymize(df: DataFrame, key: str, text: str = "text", found: str | None = None) -> DataFrame:
    """Replace personal data in the whole text: mail addresses (the name before
    the @), phone numbers, card, account (IBAN) and social security numbers, network addresses,
    dates (1984-02-29 or 29/02/1984) and hexadecimal secrets.

    ``key`` is secret: who has it can undo the pseudonyms. It becomes part of
    the query plan, so keep plans and event logs as safe as the key. A null
    text stays null; a text without such values stays as it is. ``found`` names
    a column for the number of values that match a pattern, valid or not; a
    column of that name is replaced.
    """
    values = F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0))
    between = F.split(F.col(text), ANY, -1)
    woven = F.array_join(F.zip_with(between, values, lambda outside, value: F.concat(
        outside, F.when(value.isNull(), "").otherwise(pseudonym(value, key)))), "")
    hint = F.col(text).rlike(HINT)
    new = F.when(hint, F.when(F.size(values) > 0, woven).otherwise(F.col(text))).otherwise(F.col(text))
    if found:
        count = F.when(hint, F.size(values)).otherwise(0)
        df = df.withColumn(found, F.coalesce(count, F.lit(0)).cast("long"))
    return df.withColumn(text, new)
