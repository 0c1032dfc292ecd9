"""Keyed pseudonyms for personal data that keep the format of what they replace.

Numbers, dates and addresses are found by pattern and checked. Their digits and
letters then pass a Feistel network: in each round the symbols at every second
place are shifted by a keyed hash of the others. That permutes all values of a
format among themselves, so equal values get equal pseudonyms in every
document, different values different ones, and who holds the key can undo it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.llm.decontaminate import bind

ROUNDS = 8
_NAME = r"[\p{L}\p{N}._%+\-]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
EMAIL = rf"(?<!{_NAME}){_NAME}{{1,64}}+@(?:[\p{{L}}\p{{N}}\-]{{1,63}}\.){{1,8}}\p{{L}}{{2,24}}"
IP_ADDRESS = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\d|\.\d)"
DATE = r"(?<![\d\-])\d{4}-\d{2}-\d{2}(?![\d\-])|(?<![\d/.])(?:\d{1,2}/\d{1,2}/|\d{1,2}\.\d{1,2}\.)\d{4}(?![\d/])"
SOCIAL_NUMBER = r"(?<![\d\-])\d{3}-\d{2}-\d{4}(?![\d\-])"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3})(?!\d)"
PHONE = (r"(?<![\d+])(?:\+\d{1,3}[ .\-]?)?(?:\(\d{2,4}\)[ .\-]?|\d{2,4}[ .\-])\d{3}[ .\-]\d{4}(?!\d)"
         r"|(?<![\d+])\+\d{1,3}(?:[ .\-]?\d{2,4}){2,5}(?!\d)"
         r"|(?<![\d+])\+\d{1,3} ?(?:\(\d\) ?)?\d{1,4}(?:[ ./\-]?\d{2,4}){1,5}(?!\d)")
# Numbers as dialled within a country. Only the first digit is looked at, as pseudonyms keep its kind.
NATIONAL_PHONE = (
    r"(?<![\d+(])(?<!\d[.,/\-])(?:(?=\(?0)(?:"
    r"\d\d(?:[ .\-]\d\d){4}"  # 06 12 34 56 78
    r"|\d{4} \d(?: \d\d){4}"  # 0033 6 12 34 56 78
    r"|(?:\(\d{2,5}\) ?|\d{2,5}(?: ?[/\-] ?| ))(?:\d{3,4}[ \-]\d{3,5}|\d{5,9})"  # 020 7946 0958, 030 1234567
    r"|(?:\(\d{3,5}\) ?|\d{3,5}(?: ?[/\-] ?| ))\d{2,3}(?:[ \-]\d\d){2,3}"  # 089 123 45 67
    r"|\d{10,11})"  # 0612345678
    r"|(?=[6-9])(?:\d{3}(?:([ .\-])\d{3}\1\d{3}|(?:[ .\-]\d\d){3})|\d\d[ .\-]\d{3}(?:[ .\-]\d\d){2}))"  # 612 345 678, 91 123 45 67
    r"(?!\d|[.,]\d)")
# Countries by the length of their international bank account numbers.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}
IBAN = r"(?<![0-9A-Za-z])(?=[A-Z]{2}\d\d)(?:" + "|".join(
    rf"(?:{names})\d\d(?: ?[0-9A-Z]{{4}}){{{n // 4 - 1}}}" + (rf" ?[0-9A-Z]{{{n % 4}}}" if n % 4 else "")
    for n, names in _IBAN_COUNTRIES.items()) + r")(?![0-9A-Za-z])"
SECRET = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])"
PERSONAL = "|".join([EMAIL, IP_ADDRESS, DATE, SOCIAL_NUMBER, CARD, PHONE, NATIONAL_PHONE, SECRET, IBAN])

_DIGITS, _LETTERS, _HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "0123456789abcdef"
_FIRST_DAY, _DAY_PARTS = "1800-01-01", (400, 365)  # dates are permuted among 400 * 365 days
# Days after the 12th that exist in the same months: days, months, first year, step and number of years.
_LATE_DATES = [(list(range(13, 29)), list(range(1, 13)), 1800, 1, 400),
               ([29, 30], [1, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12], 1800, 1, 400),
               ([31], [1, 3, 5, 7, 8, 10, 12], 1800, 1, 400),
               ([29], [2], 1904, 4, 49)]


class Pseudonymiser:
    """Column expressions that replace personal data under a key, or with ``undo`` restore it."""

    def __init__(self, key: str, undo: bool = False):
        self.key, self.undo = key, undo

    def permuted(self, symbols: Column, sizes: Column, kind: str) -> Column:
        """Permute an array of numbers, each from 0 to below its element of ``sizes``."""
        def one_round(state: Column, number: Column) -> Column:
            others = F.transform(state, lambda v, i: F.when((i + number) % 2 == 1, v).otherwise(F.lit(-1)))
            digest = F.sha2(F.concat_ws("|", F.lit(self.key), F.lit(kind), number.cast("string"),
                                        F.array_join(others, ",")).cast("binary"), 256)

            def shifted(d: Column) -> Column:
                def shift(v: Column, i: Column) -> Column:
                    by = F.pmod(F.xxhash64(d, i), F.get(sizes, i))
                    moved = F.pmod(v - by if self.undo else v + by, F.get(sizes, i)).cast("int")
                    return F.when((i + number) % 2 == 0, moved).otherwise(v)
                return F.transform(state, shift)
            return bind(digest, shifted)

        rounds = F.sequence(F.lit(ROUNDS), F.lit(1)) if self.undo else F.sequence(F.lit(1), F.lit(ROUNDS))
        return F.aggregate(rounds, symbols, one_round)

    def _filled(self, value: Column, alphabets: tuple[str, ...], kind: str) -> Column:
        """Permute the characters of ``value`` found in ``alphabets``, within each; case and others stay."""
        def at(c: Column) -> Column:
            return F.coalesce(*[F.nullif(F.position(F.lower(c), F.lit(a)), F.lit(0)) for a in alphabets]) - 1

        def alphabet(c: Column) -> Column:
            return F.coalesce(*[F.when(F.position(F.lower(c), F.lit(a)) > 0, F.lit(a)) for a in alphabets])

        def rebuilt(chars: Column, new: Column) -> Column:
            def add(done: Column, c: Column) -> Column:
                put = F.substring(alphabet(c), F.get(new, done["used"]) + 1, F.lit(1))
                put = F.when(c == F.lower(c), put).otherwise(F.upper(put))
                return F.struct(F.concat(done["text"], F.coalesce(put, c)).alias("text"),
                                (done["used"] + F.when(at(c).isNull(), 0).otherwise(1)).alias("used"))
            return F.aggregate(chars, F.struct(F.lit("").alias("text"), F.lit(0).alias("used")), add,
                               lambda done: done["text"])

        def replaced(chars: Column) -> Column:
            places = F.filter(chars, lambda c: at(c).isNotNull())
            new = self.permuted(F.transform(places, at), F.transform(places, lambda c: F.length(alphabet(c))), kind)
            return bind(new, lambda n: rebuilt(chars, n))

        return bind(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)), replaced)

    def _card(self, value: Column) -> Column:
        """All digits but the last are permuted, and the last is the right check digit. What has a wrong one stays."""
        def check(digits: Column) -> Column:
            from_right = F.transform(F.reverse(F.regexp_extract_all(digits, F.lit(r"\d"), F.lit(0))),
                                     lambda c, i: c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
            return F.pmod(-F.aggregate(from_right, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d)), F.lit(10))

        body = F.regexp_extract(value, r"(?s)^(.*)\d$", 1)
        valid = F.substring(value, -1, 1).cast("int") == check(body)
        return F.when(valid, bind(self._filled(body, (_DIGITS,), "card"),
                                  lambda new: F.concat(new, check(new).cast("string")))).otherwise(value)

    def _iban(self, value: Column) -> Column:
        """All but the country is permuted; the check digits keep their distance from the right ones, modulo 97."""
        def right(account: Column) -> Column:
            symbols = F.regexp_extract_all(F.concat(account, F.substring(value, 1, 2)), F.lit("[0-9A-Z]"), F.lit(0))
            return 98 - F.aggregate(symbols, F.lit(0), lambda s, c: F.when(c.between("0", "9"), s * 10 + c.cast("int"))
                                    .otherwise(s * 100 + F.ascii(c) - 55) % 97) * 100 % 97

        account, check = F.substring(value, 5, 40), F.substring(value, 3, 2).cast("int")
        # Right check digits are 02 to 98; others stay.
        return bind(self._filled(account, (_DIGITS, _LETTERS), "iban"), lambda new: F.concat(
            F.substring(value, 1, 2),
            F.when(check.between(2, 98), F.lpad((F.pmod(check - right(account) + right(new) - 2, F.lit(97)) + 2).cast("string"), 2, "0"))
            .otherwise(F.substring(value, 3, 2)), new))

    def _number(self, value: Column) -> Column:
        """Digits are permuted, but for a country code or a leading 0; a first digit of 1 to 5, or 6 to 9, stays one."""
        kept = F.regexp_extract(value, r"^(\+\d{1,3}(?=\D)|\(?0|\(|)", 1)
        rest = F.substring(value, F.length(kept) + 1, F.length(value))
        first = F.when(kept.isin("", "("), F.translate(F.substring(rest, 1, 1), "123456789", "abcdefghi")).otherwise(F.substring(rest, 1, 1))
        new = self._filled(F.concat(first, F.substring(rest, 2, 99)), (_DIGITS, "abcde", "fghi"), "number")
        return F.concat(kept, F.translate(new, "abcdefghi", "123456789"))

    def _secret(self, value: Column) -> Column:
        new = self._filled(F.lower(value), (_HEX,), "secret")
        return F.when(value == F.lower(value), new).otherwise(F.upper(new))

    def _address(self, value: Column) -> Column:
        octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
        return F.array_join(self.permuted(octets, F.array_repeat(F.lit(256), 4), "ip"), ".")

    def _date(self, value: Column) -> Column:
        """A date in the same notation; day-first is tried before month-first. What is no date stays.

        A date is only read month first if its day is over 12. Such dates are permuted
        among themselves, so that their pseudonyms are read the same way.
        """
        point = F.when(value.contains("."), ".").otherwise("/")
        full = F.length(value) == 10
        day, month = F.when(full, "dd").otherwise("d"), F.when(full, "MM").otherwise("M")
        usual = F.when(value.contains("-"), "yyyy-MM-dd").otherwise(F.concat(day, point, month, point, F.lit("yyyy")))
        turned = F.concat(month, point, day, point, F.lit("yyyy"))
        first, (years, days) = F.lit(_FIRST_DAY).cast("date"), _DAY_PARTS

        def parsed(notation: Column) -> Column:
            return F.try_to_timestamp(value, notation).cast("date")

        def written(date: Column, notation: Column) -> Column:
            return F.call_function("date_format", date, notation)

        count = F.datediff(parsed(usual), first)
        moved = bind(self.permuted(F.array((count / days).cast("int"), F.pmod(count, F.lit(days))), F.array(F.lit(years), F.lit(days)), "date"),
                     lambda n: F.date_add(first, F.get(n, 0) * days + F.get(n, 1)))
        return F.coalesce(F.when(count.between(0, years * days - 1), written(moved, usual)),
                          F.when(parsed(usual).isNull(), written(self._late_date(parsed(turned)), turned)), value)

    def _late_date(self, date: Column) -> Column:
        """A date after the 12th of a month becomes another one; null outside the years that are permuted."""
        def kind(days: list[int], months: list[int], first: int, step: int, years: int) -> Column:
            fits = (F.dayofmonth(date).isin(days) & F.month(date).isin(months)
                    & F.year(date).between(first, first + step * (years - 1)) & ((F.year(date) - first) % step == 0))
            return F.when(fits, F.struct(
                F.lit(first).alias("first"), F.lit(step).alias("step"), F.lit(years).alias("years"),
                F.array(*map(F.lit, months)).alias("months"), F.array(*map(F.lit, days)).alias("days")))

        def moved(k: Column) -> Column:
            parts = F.array(((F.year(date) - k["first"]) / k["step"]).cast("int"),
                            F.array_position(k["months"], F.month(date)).cast("int") - 1,
                            F.array_position(k["days"], F.dayofmonth(date)).cast("int") - 1)
            new = self.permuted(parts, F.array(k["years"], F.size(k["months"]), F.size(k["days"])), "late date")
            return bind(new, lambda n: F.make_date(k["first"] + F.get(n, 0) * k["step"], F.get(k["months"], F.get(n, 1)),
                                                   F.get(k["days"], F.get(n, 2))))

        return bind(F.coalesce(*[kind(*k) for k in _LATE_DATES]), lambda k: F.when(k.isNotNull(), moved(k)))

    def pseudonym(self, value: Column) -> Column:
        """The pseudonym of one string that matches ``PERSONAL``."""
        name = F.regexp_extract(value, "^([^@]*)", 1)
        return (F.when(value.contains("@"), F.concat(self._filled(name, (_DIGITS, _LETTERS), "email"),
                                                     F.regexp_extract(value, "(@.*)$", 1)))
                .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), self._address(value))
                .when(value.rlike(r"^(\d{4}-\d\d-\d\d|\d{1,2}[/.]\d{1,2}[/.]\d{4})$"), self._date(value))
                .when(value.rlike("^[0-9a-fA-F]{32,}$"), self._secret(value))
                .when(value.rlike(r"^(\d{13,}|\d{4}([ \-]\d{4}){3})$"), self._card(value))
                .when(value.rlike("^[A-Z]"), self._iban(value))
                .otherwise(self._number(value)))

    def text(self, text: Column) -> Column:
        """``text`` with all personal data replaced; a text without any stays as it is."""
        def joined(found: Column) -> Column:
            new = F.transform(found, self.pseudonym)
            pairs = F.zip_with(F.split(text, PERSONAL, -1), new, lambda kept, n: F.concat(kept, F.coalesce(n, F.lit(""))))
            return F.when(F.size(found) > 0, F.array_join(pairs, "")).otherwise(text)
        return F.when(text.rlike("[0-9@]"), bind(F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)), joined)).otherwise(text)


def pseudonymise(docs: DataFrame, key: str, undo: bool = False) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced and, if there, ``n_chars`` brought up to date.

    Replaced are e-mail addresses (the part before the @), IP addresses, dates,
    card and account numbers, social security and phone numbers, and long
    hexadecimal secrets. Phone numbers are found in international notation and
    as written in English, French, German and Spanish texts; without a country
    code, a leading 0 or separators they can't be told from other numbers and
    stay. A card number is only one if its check digit is right, as is that of
    its pseudonym. International account numbers stay valid, or invalid, under
    their check digits. Null texts, texts without such data and all other columns stay
    as they are. ``undo`` with the same ``key`` restores the texts.
    """
    out = docs.withColumn("text", Pseudonymiser(key, undo).text(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.coalesce(F.length("text"), "n_chars"))
                             .cast(docs.schema["n_chars"].dataType))
    return out
