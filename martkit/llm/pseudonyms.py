"""Replace personal data in texts by pseudonyms of the same format.

A keyed Feistel network permutes the values of each format: an e-mail name stays a name of the
same shape, a card number stays a valid card number, a date stays a date. Equal values get
equal pseudonyms in every document, different values different ones.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.storage import table

ROUNDS = 8
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Names are taken from their start only, so that long runs of letters are read once.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])"
# Cards as they are usually written, from each place where one can begin. They can stand next to
# other numbers, so they must begin like those of the card issuers.
_GROUPS = [(4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 4, 5), (4, 3, 3, 3), (6, 10), (8, 8)]
_WRITTEN = "|".join([r"\d{13,19}", *["[ -]".join(rf"\d{{{n}}}" for n in sizes) for sizes in _GROUPS]])
USUAL_CARD = rf"(?<![\w.])(?=[3-6]|2[2-7])(?=({_WRITTEN})(?!\w))"
# Numbers in a row, parted by single spaces or hyphens, long enough to hold a card.
NUMBERS = r"(?<![\w.])(?=\d(?:[ -]?\d){12})\d++(?!\w)(?:[ -]\d++(?!\w))*+"
PHONE = r"(?<![\w.+-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])"
SOCIAL_SECURITY = r"(?<![\w.-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])"
IPV4 = rf"(?<![\w.-]){_OCTET}(?:\.{_OCTET}){{3}}(?![\w-]|\.\d)"
DATE_LAYOUTS = {
    "yyyy-MM-dd": r"(?<![\w.-])(?:19|20)\d{2}-[01]\d-[0-3]\d(?![\w-])",
    "dd.MM.yyyy": r"(?<![\w.-])[0-3]\d\.[01]\d\.(?:19|20)\d{2}(?![\w-])",
    "MM/dd/yyyy": r"(?<![\w./-])[01]\d/[0-3]\d/(?:19|20)\d{2}(?![\w/-])",
}
# Dates are permuted among the 270 * 270 days from 1900-01-01 (to 2099-08-05).
DATE_SIDE = 270


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed a single time."""
    return F.transform(F.array(value), use)[0]


def _noise(key: str, *parts: Column) -> Column:
    """A number that depends on the key and the parts."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


def permute_text(value: Column, key: str) -> Column:
    """Permute digits among digits and ASCII letters among letters of the same case, position
    by position; other characters stay."""

    def shifted(char: Column, noise: Column) -> Column:
        code = F.ascii(char)

        def within(first: int, size: int) -> Column:
            return F.chr(F.lit(first) + (code - first + noise) % size)

        return (
            F.when(code.between(48, 57), within(48, 10))
            .when(code.between(97, 122), within(97, 26))
            .when(code.between(65, 90), within(65, 26))
            .otherwise(char)
        )

    def one_round(halves: Column, number: Column) -> Column:
        a, b = halves["a"], halves["b"]
        places = F.when(F.length(a) > 0, F.sequence(F.lit(1), F.length(a))).otherwise(F.array().cast("array<int>"))
        moved = F.array_join(F.transform(places, lambda i: shifted(F.substring(a, i, F.lit(1)), _noise(key, number, i, b))), "")
        return F.struct(b.alias("a"), moved.alias("b"))

    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("a"), F.substring(value, half + 1, F.length(value)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round, lambda s: F.concat(s["a"], s["b"]))


def permute_number(value: Column, left: int, right: int, key: str) -> Column:
    """Permute the whole numbers from 0 to ``left * right - 1``."""

    def one_round(halves: Column, number: Column) -> Column:
        size = F.when(number % 2 == 1, F.lit(left)).otherwise(F.lit(right))
        return F.struct(halves["b"].alias("a"), ((halves["a"] + _noise(key, number, halves["b"])) % size).alias("b"))

    value = value.cast("long")
    start = F.struct(F.floor(value / right).alias("a"), (value % right).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round, lambda s: s["a"] * right + s["b"])


def _luhn_sum(number: Column) -> Column:
    """Luhn sum of the digits of ``number`` as they count with a check digit to come after."""

    def summed(digits: Column) -> Column:
        def counted(i: Column) -> Column:
            d = F.substring(digits, i, F.lit(1)).cast("int")
            return F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2)

        return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + counted(i))

    return _once(F.reverse(_digits(number)), summed)


def _email(value: Column, key: str) -> Column:
    """Names with letters outside ASCII are spelled in hexadecimal first, so none stays readable."""
    name = F.substring_index(value, "@", 1)
    plain = F.when(name.rlike(r"[^\x00-\x7F]"), F.lower(F.hex(F.encode(name, "UTF-8")))).otherwise(name)
    return F.concat(permute_text(plain, key), F.lit("@"), F.substring_index(value, "@", -1))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _spelled_like(digits: Column, value: Column) -> Column:
    """``digits`` with the spaces and marks that stand between the digits of ``value``."""

    def spelled(digits: Column) -> Column:
        def at(i: Column) -> Column:
            char = F.substring(value, i, F.lit(1))
            place = F.length(_digits(F.substring(value, F.lit(1), i)))
            return F.when(char.between("0", "9"), F.substring(digits, place, F.lit(1))).otherwise(char)

        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), at), "")

    return _once(digits, spelled)


def _check_digit(body: Column) -> Column:
    return ((F.lit(10) - _luhn_sum(body) % 10) % 10).cast("string")


def _card_body(value: Column) -> Column:
    return F.substring(value, F.lit(1), F.length(value) - 1)


def _cards(text: Column) -> Column:
    """A pattern for the valid card numbers of a text, NULL if it has none: those in a usual form,
    and other runs of digits that hold none of these."""

    def valid(pattern: str, group: int) -> Column:
        found = F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)))
        return F.filter(found, lambda v: _check_digit(_card_body(v)) == F.right(v, F.lit(1)))

    def pattern(usual: Column) -> Column:
        other = F.filter(valid(CARD, 0), lambda v: ~F.exists(usual, lambda u: F.contains(v, u)))
        either = F.array_join(F.concat(usual, other), "|")
        return F.concat(F.lit(r"(?<![\w.])(?:"), F.nullif(either, F.lit("")), F.lit(r")(?!\w)"))

    return _once(valid(USUAL_CARD, 1), pattern)


def _card(value: Column, key: str) -> Column:
    new = _once(permute_text(_card_body(_digits(value)), key), lambda body: F.concat(body, _check_digit(body)))
    return _spelled_like(new, value)


def _phone(value: Column, key: str) -> Column:
    """The last ten digits change, however they are written; a country code before them stays."""
    digits = _digits(value)
    code = F.length(digits) - 10
    new = permute_text(F.right(digits, F.lit(10)), key)
    return _spelled_like(F.concat(F.substring(digits, F.lit(1), code), new), value)


def _ipv4(value: Column, key: str) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda a, b: a * 256 + b.cast("long"))
    new = permute_number(number, 65536, 65536, key)
    return F.concat_ws(".", *[(F.shiftright(new, n) % 256).cast("string") for n in (24, 16, 8, 0)])


def _date(layout: str):
    def permuted(value: Column, key: str) -> Column:
        start = F.lit("1900-01-01").cast("date")
        day = F.datediff(F.try_to_date(value, layout), start)
        new = F.date_add(start, permute_number(day, DATE_SIDE, DATE_SIDE, key).cast("int"))
        return F.when(day.between(0, DATE_SIDE * DATE_SIDE - 1), F.date_format(new, layout)).otherwise(value)

    return permuted


KINDS = [
    (EMAIL, _email),
    (NUMBERS, None),
    (PHONE, _phone),
    (SOCIAL_SECURITY, permute_text),
    (IPV4, _ipv4),
    *[(pattern, _date(layout)) for layout, pattern in DATE_LAYOUTS.items()],
]


def _replaced(text: Column, pattern: Column, new_value) -> Column:
    """``text`` with each match of ``pattern`` replaced, and ``n``, how many values changed.
    ``new_value`` turns a match into its replacement and the number of values changed in it."""

    def rebuilt(new: Column) -> Column:
        parts = F.transform(F.split(text, pattern, -1), lambda p, i: F.concat(p, F.coalesce(F.get(new, i)["text"], F.lit(""))))
        changed = F.aggregate(new, F.lit(0), lambda n, v: n + v["n"])
        return F.struct(F.array_join(parts, "").alias("text"), changed.alias("n"))

    found = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), new_value)
    as_it_is = F.struct(text.alias("text"), F.lit(0).alias("n"))
    return F.when(F.rlike(text, pattern), _once(found, rebuilt)).otherwise(as_it_is)


def _new_value(permuted, key: str):
    def new_value(old: Column) -> Column:
        return _once(permuted(old, key), lambda new: F.struct(new.alias("text"), (new != old).cast("int").alias("n")))

    return new_value


def _new_numbers(key: str):
    """Replaces the cards within numbers in a row, each row of numbers on its own: a text with very
    many cards is then never searched for all of them at every place."""
    return lambda numbers: _once(_cards(numbers), lambda cards: _replaced(numbers, cards, _new_value(_card, key)))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Return ``docs`` with personal data in ``text`` replaced, and ``n_replaced`` (int, replacing
    a column of that name): the number of values that changed. All other columns stay.

    Replaced are e-mail names (the domain stays), card numbers with a right check digit, phone
    numbers (the country code stays), US social security numbers, IPv4 addresses, and calendar
    dates from 1900 to 2099 in three layouts. A card, phone number or date gets the same pseudonym
    however it is written. Numbers that fail their check stay as they are. NULL stays NULL with 0
    replaced; texts of any length are read whole. Keep ``key`` secret."""
    columns = [c for c in docs.columns if c != "n_replaced"]
    new = F.struct(F.col(text).alias("text"), F.lit(0).alias("n"))
    out = docs.select(F.struct(*columns).alias("row"), new.alias("new"))
    for pattern, permuted in KINDS:
        new_value = _new_value(permuted, key) if permuted else _new_numbers(key)
        step = _replaced(F.col("new.text"), F.lit(pattern), new_value)
        out = out.select("row", F.col("new.n").alias("n"), step.alias("new"))
        out = out.select("row", F.struct("new.text", (F.col("n") + F.col("new.n")).alias("n")).alias("new"))
    return out.select(
        *[F.col("new.text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in columns],
        F.col("new.n").alias("n_replaced"),
    )


def pseudonymous_documents(spark, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms.

    The key comes from the session setting ``martkit.pseudonym.key``. Without it a random one is
    drawn, so that pseudonyms agree within this result but with no other."""
    key = spark.conf.get("martkit.pseudonym.key", None) or secrets.token_hex(16)
    return pseudonymise(table(spark, folder, "documents").select("doc_id", "text"), key)
