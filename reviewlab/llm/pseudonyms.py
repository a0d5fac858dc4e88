"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A value that passes its kind's validation is read as an integer within the
kind's range and moved by a keyed permutation of that range. So its pseudonym
looks like the original, is valid where the original was, and is the same
wherever the value occurs, however it is punctuated.
"""

from __future__ import annotations

import datetime as dt
import ipaddress
import os
import re
import secrets
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlab.llm.feistel import NumberCipher
from reviewlab.llm.storage import map_rows

FIRST_DAY = dt.date(1900, 1, 1)
N_DAYS = (dt.date(2100, 1, 1) - FIRST_DAY).days
#: Formats by separator; the first that gives a valid date is taken.
DATE_FORMATS = {"-": ["%Y-%m-%d"], "/": ["%m/%d/%Y", "%d/%m/%Y"], ".": ["%d.%m.%Y"]}

#: Names the secret key outside the program.
KEY_VARIABLE = "PSEUDONYM_KEY"

#: Tried in this order at each place of the text.
PATTERN = re.compile(r"""
    (?<![\w.%+-])(?P<email>[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})
  | (?<![\w.])(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?![\w]|\.\d)
  | (?<![\w:.])(?P<ipv6>(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4})(?![\w:])
  | (?<![\w.-])(?P<date>\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\w-])
  | (?<![\w-])(?P<ssn>\d{3}-\d\d-\d{4})(?![\w-])
  | (?<!\w)(?P<iban>[A-Z]{2}\d\d(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)(?!\w)
  | (?<!\w)(?P<access_key>A(?:KIA|SIA)[A-Z0-9]{16})(?!\w)
  | (?<![A-Za-z0-9])(?P<password>(?:[Pp]ass(?:word|wd)|PASS(?:WORD|WD)|pwd|PWD)["']?[ ]?[=:][ ]?["']?[^\s"'<>]{6,})
  | (?<!\w)(?P<secret>[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?!\w)
  | (?<![\w+])(?P<phone>(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}|\d{3}-\d{3}-\d{4}
      |[2-9]\d\d(?P<gap>[ .])[2-9]\d\d(?P=gap)\d{4}|0\d{2,4}[ -]\d{3,4}[ -]\d{3,4})(?!\w)
  | (?<![\w.-])(?P<card>\d(?:[ -]?\d){12,18})(?![\w-]|\.\d)
""", re.VERBOSE)

ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
#: Accented letters of names, as Latin-1 orders them.
ACCENTED = tuple("".join(chr(c) for c in range(first, first + 31) if c not in (0xD7, 0xF7)) for first in (0xC0, 0xE0))
HEX = ("0123456789abcdef", "0123456789ABCDEF")

#: Longer values are permuted in pieces of this many characters.
PIECE_CHARS = 128

PSEUDONYMS = pa.schema([("text", pa.string()), ("n_replaced", pa.int64()), ("replaced_kinds", pa.list_(pa.string()))])


def secret_key() -> str:
    """The key that ``PSEUDONYM_KEY`` holds, so that values stay linked between runs.

    Without it a new random key is drawn: values are then linked within this
    run only, and nobody can undo the pseudonyms.
    """
    return os.environ.get(KEY_VARIABLE) or secrets.token_hex(32)


def check_digit(digits: str) -> int:
    """The Luhn digit that completes ``digits``."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def iban_check(country: str, account: str) -> str:
    """The two check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in f'{account}{country}00')) % 97:02d}"


class Pseudonymiser:
    """Replaces personal values in texts under one secret key."""

    def __init__(self, key: str):
        if not key:
            raise ValueError("pseudonyms need a secret key")
        self.cipher = lru_cache(maxsize=4096)(lambda kind, size: NumberCipher(size, f"{key}/{kind}"))
        self.kinds: dict[str, Callable[[str], str | None]] = {
            "email": self._email, "ip": self._ip, "ipv6": self._ipv6, "date": self._date, "ssn": self._digits, "iban": self._iban,
            "access_key": self._access_key, "password": self._password, "secret": self._secret, "phone": self._phone, "card": self._card}

    def _spell(self, kind: str, value: str, alphabets: tuple[str, ...]) -> str:
        """Permute the characters found in ``alphabets`` within their own one; all others stay."""
        if len(value) > PIECE_CHARS:
            return "".join(self._spell(kind, value[i:i + PIECE_CHARS], alphabets) for i in range(0, len(value), PIECE_CHARS))
        own = [next((a for a in alphabets if c in a), c) for c in value]
        number, size = 0, 1
        for char, alphabet in zip(value, own):
            number = number * len(alphabet) + alphabet.index(char)
            size *= len(alphabet)
        if size == 1:
            return value
        number, out = self.cipher(kind, size).encrypt(number), []
        for alphabet in reversed(own):
            number, place = divmod(number, len(alphabet))
            out.append(alphabet[place])
        return "".join(reversed(out))

    def _digits(self, value: str, kind: str = "number") -> str:
        """Permute the digits as one number and put them back between the same separators."""
        digits = iter(self._spell(kind, re.sub(r"\D", "", value), ALPHABETS[:1]))
        return re.sub(r"\d", lambda _: next(digits), value)

    def _phone(self, value: str) -> str:
        """The country code stays."""
        code = re.match(r"\+\d{1,3}(?=[ .(-])|", value).group()
        return code + self._digits(value[len(code):], "phone")

    def _card(self, value: str) -> str:
        """The last digit keeps its distance from the Luhn digit, so valid cards stay valid."""
        digits = re.sub(r"\D", "", value)
        body = self._spell("card", digits[:-1], ALPHABETS[:1])
        last = (check_digit(body) + int(digits[-1]) - check_digit(digits[:-1])) % 10
        new = iter(f"{body}{last}")
        return re.sub(r"\d", lambda _: next(new), value)

    def _ip(self, value: str) -> str | None:
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255:
            return None
        number = self.cipher("ip", 1 << 32).encrypt(int.from_bytes(bytes(parts), "big"))
        return ".".join(map(str, number.to_bytes(4, "big")))

    def _ipv6(self, value: str) -> str | None:
        """Times of day and other short numbers between colons are no addresses."""
        try:
            number = int(ipaddress.IPv6Address(value))
        except ValueError:
            return None
        return str(ipaddress.IPv6Address(self.cipher("ipv6", 1 << 128).encrypt(number))) if number >> 16 else None

    def _date(self, value: str) -> str | None:
        for style in DATE_FORMATS[re.search(r"\D", value).group()]:
            try:
                day = (dt.datetime.strptime(value, style).date() - FIRST_DAY).days
            except ValueError:
                continue
            if 0 <= day < N_DAYS:
                return (FIRST_DAY + dt.timedelta(days=self.cipher("date", N_DAYS).encrypt(day))).strftime(style)
        return None

    def _iban(self, value: str) -> str | None:
        plain = value.replace(" ", "")
        country, check, account = plain[:2], plain[2:4], plain[4:]
        if iban_check(country, account) != check:
            return None
        account = self._spell("iban", account, ALPHABETS)
        new = iter(f"{country}{iban_check(country, account)}{account}")
        return re.sub(r"\S", lambda _: next(new), value)

    def _email(self, value: str) -> str | None:
        """The name is replaced; the mail server's domain stays."""
        name, domain = value.split("@")
        new = self._spell("email", name, ALPHABETS + ACCENTED)
        return f"{new}@{domain}" if new != name else None

    def _access_key(self, value: str) -> str:
        """The four letters that tell the kind of key stay."""
        return value[:4] + self._spell("access_key", value[4:], ALPHABETS)

    def _password(self, value: str) -> str | None:
        """What follows the sign is replaced; without a digit it is more likely a word of the sentence."""
        name, secret = re.fullmatch(r"""(\w+["']?[ ]?[=:][ ]?["']?)(.+)""", value).groups()
        return name + self._spell("password", secret, ALPHABETS) if re.search(r"\d", secret) else None

    def _secret(self, value: str) -> str | None:
        if not re.search(r"\d", value) or not re.search(r"[A-Fa-f]", value):
            return None
        return self._spell("secret", value, HEX[1:] if value.isupper() else HEX[:1])

    def replace(self, text: str) -> tuple[str, Counter]:
        """The text with pseudonyms, and how many values of each kind were replaced."""
        replaced: Counter = Counter()

        def pseudonym(match: re.Match) -> str:
            new = self.kinds[match.lastgroup](match.group())
            if new is None:
                return match.group()
            replaced[match.lastgroup] += 1
            return new

        return PATTERN.sub(pseudonym, text), replaced


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, and n_replaced and replaced_kinds added.

    Null and empty texts stay as they are with no replacement. All other
    columns are kept, except earlier ones of the added names. Whoever knows
    ``key`` can undo the pseudonyms, so it must stay secret; an empty one is
    an error.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    others = [c for c in docs.columns if c not in {"text", *PSEUDONYMS.names}]
    kept = docs.select("text", *others)
    schema = pa.schema([*PSEUDONYMS, *_arrow_fields(docs.select(*others))])

    def start() -> Callable[..., Iterator[tuple]]:
        names = Pseudonymiser(key)

        def replace(text: str | None, *values: object) -> Iterator[tuple]:
            new, replaced = (None, {}) if text is None else names.replace(text)
            yield new, sum(replaced.values()), sorted(replaced), *values

        return replace

    return map_rows(kept, start, schema).select(*docs.drop(*PSEUDONYMS.names[1:]).columns, *PSEUDONYMS.names[1:])


def _arrow_fields(df: DataFrame) -> list[pa.Field]:
    from pyspark.sql.pandas.types import to_arrow_schema
    return list(to_arrow_schema(df.schema))
