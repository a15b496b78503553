"""Format-preserving pseudonyms: personal numbers, dates, addresses and secrets are permuted within their format.

Each kind of value is mapped to a number below the size of its format, permuted by a keyed Feistel network and
written back in the same shape.  Equal values get equal pseudonyms in every document, valid check digits stay valid,
and whoever holds the key can undo the mapping.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sparkfolio.llm.batches import flat_bytes, read_table, text_slices

ROUNDS = 8
KEY_SETTING = "sparkfolio.pseudonym.key"
FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()
#: Years of two digits stand for 1930 to 2029.
SHORT_FIRST_DAY, SHORT_DAYS = date(1930, 1, 1).toordinal(), date(2030, 1, 1).toordinal() - date(1930, 1, 1).toordinal()
#: Month names by language; the first language that has a name reads it, and German comes first after a day with a dot.
MONTHS = {
    "en": "january february march april may june july august september october november december".split(),
    "fr": "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split(),
    "es": "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split(),
    "de": "januar februar märz april mai juni juli august september oktober november dezember".split(),
    "short": "jan feb mar apr may jun jul aug sep oct nov dec".split(),
}
MONTH = "(?i:" + "|".join(sorted({x for names in MONTHS.values() for x in names}, key=lambda x: (-len(x), x))) + ")"


#: Longer values are permuted in pieces of so many characters.
PIECE = 64
#: Words that make a long number an account's even without a right check digit, and words that number the parts of a text.
TOLD = re.compile(r"(?i)(?<![\w@.-])(?:account|card|compte|carte|cuenta|tarjeta|konto|karte|iban)(?:\s(?:number|no|num|numéro|número|nummer|nr))?[\s.:#]{1,3}$")
PARTS = re.compile(r"(?i)(?<![\w@.-])(?:section|chapter|article|clause|version|release|v|sección|capítulo|chapitre|abschnitt|kapitel)[\s.:]{0,2}$")


def permute(value: int, size: int, key: bytes, kind: str, undo: bool = False) -> int:
    """Keyed permutation of the numbers below ``size``: a balanced Feistel network, walked until the result fits."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    rounds = range(ROUNDS - 1, -1, -1) if undo else range(ROUNDS)
    while True:
        left, right = value >> half, value & mask
        for r in rounds:
            seen = left if undo else right
            mixed = blake2b(b"%d:%d:" % (r, size) + kind.encode() + seen.to_bytes(width, "big"), key=key, digest_size=width + 4).digest()
            mixed = int.from_bytes(mixed, "big") & mask
            left, right = (right ^ mixed, left) if undo else (right, left ^ mixed)
        value = left << half | right
        if value < size:
            return value


def permute_characters(text: str, key: bytes, kind: str, undo: bool = False) -> str:
    """Permute letters and digits, each within its own class; all other characters stay where they are.

    Of a value longer than ``PIECE``, each piece is permuted in a way that depends on the pseudonym of the one before.
    """
    if len(text) > PIECE:
        out: list[str] = []
        for k in range(0, len(text), PIECE):
            before = (text[k - PIECE:k] if undo else out[-1]) if k else ""
            out.append(permute_characters(text[k:k + PIECE], key, f"{kind}:{before}", undo))
        return "".join(out)
    classes = [next((c for c in (digits, ascii_lowercase, ascii_uppercase) if x in c), "") for x in text]
    value, size = 0, 1
    for x, c in zip(text, classes):
        if c:
            value, size = value * len(c) + c.index(x), size * len(c)
    value = permute(value, size, key, kind, undo)
    out = []
    for x, c in zip(reversed(text), reversed(classes)):
        if c:
            value, at = divmod(value, len(c))
            x = c[at]
        out.append(x)
    return "".join(reversed(out))


def luhn_digit(number: str) -> str:
    """Check digit to follow ``number``."""
    total = sum(int(x) if i % 2 else sum(divmod(2 * int(x), 10)) for i, x in enumerate(reversed(number)))
    return str(-total % 10)


def checked(text: str) -> bool:
    """Whether a number ends in its check digit."""
    number = re.sub(r"\D", "", text)
    return luhn_digit(number[:-1]) == number[-1]


def _refill(shape: str, value: str) -> str:
    """``shape`` with its digits replaced by those of ``value``."""
    rest = iter(value)
    return "".join(next(rest) if x in digits else x for x in shape)


def account(text: str, key: bytes, undo: bool = False) -> str | None:
    """Card and account numbers of 13 to 19 digits: those with a right check digit keep one, others stay without.

    In running text, the latter are taken only after a word of ``TOLD``.
    """
    number = re.sub(r"\D", "", text)
    if len(set(number)) == 1:
        return None
    if luhn_digit(number[:-1]) == number[-1]:
        body = permute_characters(number[:-1], key, "card", undo)
        return _refill(text, body + luhn_digit(body))
    while True:
        number = permute_characters(number, key, "account", undo)
        if luhn_digit(number[:-1]) != number[-1]:
            return _refill(text, number)


def phone(text: str, key: bytes, undo: bool = False) -> str | None:
    """Phone numbers of 10 to 15 digits; a country code after a plus sign stays."""
    number = re.sub(r"\D", "", text)
    if not 10 <= len(number) <= 15:
        return None
    code = re.match(r"\+(\d{1,3})\b", text)
    kept = code[1] if code else ""
    return _refill(text, kept + permute_characters(number[len(kept):], key, "phone", undo))


def national_phone(text: str, key: bytes, undo: bool = False) -> str | None:
    """Phone numbers of 9 to 12 digits without country code; the digits that tell their form stay."""
    number = re.sub(r"\D", "", text)
    if not 9 <= len(number) <= 12:
        return None
    kept = 2 if number[0] == "0" else 1
    return _refill(text, number[:kept] + permute_characters(number[kept:], key, "phone", undo))


def internet_address(text: str, key: bytes, undo: bool = False) -> str | None:
    parts = text.split(".")
    if any(int(x) > 255 or x != str(int(x)) for x in parts):
        return None
    value = permute(int.from_bytes(bytes(map(int, parts)), "big"), 1 << 32, key, "ip", undo)
    return ".".join(map(str, value.to_bytes(4, "big")))


def social_security(text: str, key: bytes, undo: bool = False) -> str | None:
    """Numbers like 123-45-6789 with an area from 1 to 899 but 666, a group and a serial above zero."""
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    value = permute(((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, key, "ssn", undo)
    value, serial = divmod(value, 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def bank_account(text: str, key: bytes, undo: bool = False) -> str | None:
    """International bank account numbers whose check digits are right."""
    plain = text.replace(" ", "")

    def number(x: str) -> int:
        return int("".join(str(int(c, 36)) for c in x))

    if number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    body = permute_characters(plain[4:], key, "iban", undo)
    rest = iter(f"{plain[:2]}{98 - number(body + plain[:2] + '00') % 97:02d}{body}")
    return "".join(x if x == " " else next(rest) for x in text)


def calendar_date(text: str, key: bytes, undo: bool = False) -> str | None:
    """Dates from 1900 to 2099, year first, day first or, where only that is valid, month first.

    Years of two digits come last and stay so.
    """
    numbers = re.findall(r"\d+", text)
    short = max(map(len, numbers)) == 2
    first, days = (SHORT_FIRST_DAY, SHORT_DAYS) if short else (FIRST_DAY, DAYS)
    orders = ("ymd",) if len(numbers[0]) == 4 else ("dmy", "mdy")
    for order in orders:
        part = {k: int(x) for k, x in zip(order, numbers)}
        if short:
            part["y"] += 2000 if part["y"] < 30 else 1900
        try:
            day = date(part["y"], part["m"], part["d"]).toordinal() - first
        except ValueError:
            continue
        if not 0 <= day < days:
            return None
        while True:  # a month-first date must stay one that can't be read day first, else it couldn't be undone
            day = permute(day, days, key, "date", undo)
            new = date.fromordinal(day + first)
            if order != "mdy" or new.day > 12:
                break
        found = {"y": f"{new.year % 100:02d}" if short else f"{new.year:04d}", "m": f"{new.month:02d}", "d": f"{new.day:02d}"}
        rest = iter(order)
        return re.sub(r"\d+", lambda _: found[next(rest)], text)
    return None


def _ordinal(day: int) -> str:
    return "th" if 10 < day < 20 else {1: "st", 2: "nd", 3: "rd"}.get(day % 10, "th")


def named_date(text: str, key: bytes, undo: bool = False) -> str | None:
    """Dates from 1900 to 2099 with the month's name, which is replaced by one of the same language and case."""
    name = re.search(MONTH, text)[0]
    digit, year = re.findall(r"\d+", text)
    case = next((f for f in (str.lower, str.capitalize, str.upper) if f(name) == name), None)
    ending = re.search(r"\d(st|nd|rd|th|er)(?![a-z])", text)
    languages = sorted(MONTHS, key=lambda x: x != "de") if re.match(r"\d+\.", text) else list(MONTHS)

    def language(month: str) -> str:
        return next(x for x in languages if month in MONTHS[x])

    spoken = language(name.lower())
    try:
        day = date(int(year), MONTHS[spoken].index(name.lower()) + 1, int(digit)).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if case is None or not 0 <= day < DAYS or ending and ending[1] != ("er" if digit == "1" and ending[1] == "er" else _ordinal(int(digit))):
        return None
    while True:  # what is written must be read in the same way, else it couldn't be undone
        day = permute(day, DAYS, key, "date", undo)
        new = date.fromordinal(day + FIRST_DAY)
        month = MONTHS[spoken][new.month - 1]
        if language(month) == spoken and (digit[0] != "0" or new.day < 10) and not (ending and ending[1] == "er" and new.day > 1):
            break
    if ending and ending[1] != "er":
        text = text[:ending.start(1)] + _ordinal(new.day) + text[ending.end(1):]
    rest = iter(sorted([(text.index(digit), f"{new.day:02d}" if digit[0] == "0" else str(new.day)), (text.rindex(year), str(new.year))]))
    return re.sub(r"\d+", lambda _: next(rest)[1], re.sub(MONTH, case(month), text, count=1))


def email(text: str, key: bytes, undo: bool = False) -> str | None:
    """Everything but the top-level domain changes."""
    name, _, top = text.rpartition(".")
    return f"{permute_characters(name, key, 'email', undo)}.{top}"


def secret(text: str, key: bytes, undo: bool = False) -> str | None:
    return permute_characters(text, key, "secret", undo)


#: The first kind whose pattern matches and whose check passes takes the value.
KINDS: dict[str, tuple[str, Callable[..., str | None]]] = {
    "secret": (r"""(?i:\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\b["']?\s{0,3}[=:]\s{0,3}["']?)(?P<secret>[A-Za-z0-9_/+=.-]{12,})""", secret),
    "email": (r"(?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})", email),
    "bank": (r"(?<![A-Za-z0-9])(?P<bank>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])", bank_account),
    "date": (r"(?<![\d./-])(?P<date>\d{4}([-/.])\d{1,2}\2\d{1,2}|\d{1,2}([-/.])\d{1,2}\3(?:\d{4}|\d{2}))(?![\d/-]|\.\d)", calendar_date),
    "day_month": (rf"(?<!\w)(?P<day_month>\d{{1,2}}(?:st|nd|rd|th|er|\.)?[\s-](?:de\s|of\s)?{MONTH}(?:,?\s|-)(?:del?\s)?\d{{4}})(?!\w)", named_date),
    "month_day": (rf"(?<!\w)(?P<month_day>{MONTH}\s\d{{1,2}}(?:st|nd|rd|th)?,?\s\d{{4}})(?!\w)", named_date),
    "ssn": (r"(?<![\d-])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\d-])", social_security),
    "ip": (r"(?<![\d.])(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?!\d|\.\d)", internet_address),
    "account": (r"(?<![\d+])(?P<account>\d{13,19}|\d{4}([ -])\d{4}\2\d{4}\2\d{1,7}|\d{4}([ -])\d{6}\3\d{5})(?!\d)", account),
    "phone": (r"(?<![\w+])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}|\d{3}([ .-])\d{3}\2\d{4})(?!\d)", phone),
    # French; British and German with an area code; Spanish
    "national": (r"(?<![\w+./-])(?P<national>0[1-9](?:[ .-]?\d{2}){4}|(?:0[1-9]\d{1,3}(?: ?[/-] ?| )|\(0[1-9]\d{1,3}\) ?)\d{3,4}(?: ?\d{2,4}){0,2}"
                 r"|[6-9]\d\d([ -])\d{3}\2\d{3}|[6-9]\d\d([ -])\d\d\3\d\d\3\d\d|[89]\d([ -])\d{3}\4\d\d\4\d\d)(?![\w/-]|\.\d)", national_phone),
}


@lru_cache(maxsize=1)
def _patterns() -> dict[str, re.Pattern]:
    return {kind: re.compile(pattern) for kind, (pattern, _) in KINDS.items()}


def pseudonymize(text: str, key: bytes, undo: bool = False) -> tuple[str, int]:
    """The text with every personal value replaced, and how many there were."""
    spots: list[tuple[int, int, str]] = []
    for kind, pattern in _patterns().items():
        if kind == "email" and "@" not in text:
            continue
        for m in pattern.finditer(text):
            a, b = m.span(kind)
            if any(a < y and x < b for x, y, _ in spots):
                continue
            before = text[max(0, a - 40):a]
            if kind == "ip" and PARTS.search(before) or kind == "account" and not checked(m[kind]) and not TOLD.search(before):
                continue
            new = KINDS[kind][1](m[kind], key, undo)
            if new is not None:
                spots.append((a, b, new))
    out, at = [], 0
    for a, b, new in sorted(spots):
        out += [text[at:a], new]
        at = b
    return "".join([*out, text[at:]]), len(spots)


def pseudonymize_documents(docs: DataFrame, key: bytes, text: str = "text", undo: bool = False) -> DataFrame:
    """Replace ``text`` and add ``n_replaced``.

    Null texts stay null with a count of 0.  Texts without digit, ``@``, ``=`` or ``:`` can't hold a value and pass
    untouched.
    """
    kept = docs.drop("n_replaced")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "n_replaced int"])
    telling = np.isin(np.arange(256), np.frombuffer(b"0123456789@=:", np.uint8))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            column = part.column(text)
            data, bounds = flat_bytes(column)
            told = np.concatenate(([0], np.cumsum(telling[data])))[bounds]
            texts, count = column.to_pylist(), np.zeros(len(column), np.int32)
            for i in np.flatnonzero(np.diff(told)):
                texts[i], count[i] = pseudonymize(texts[i], key, undo)
            at = part.schema.get_field_index(text)
            yield part.set_column(at, part.schema.field(at), pa.array(texts, column.type)).append_column("n_replaced", pa.array(count))

    return kept.mapInArrow(run, schema)


def session_key(spark: SparkSession) -> bytes:
    """The key in ``sparkfolio.pseudonym.key``; without it a public one, whose pseudonyms anyone can undo."""
    return blake2b(spark.conf.get(KEY_SETTING, "public").encode()).digest()


def private_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its personal values replaced by pseudonyms."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return pseudonymize_documents(docs, session_key(spark))
