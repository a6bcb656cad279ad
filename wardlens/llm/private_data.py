"""Replace personal data and secrets in texts by consistent surrogates of the same type and format."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from secrets import token_hex

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.text import whole_text

#: The key that surrogates follow from. Whoever knows it can undo the replacement.
KEY_SETTING = "spark.wardlens.surrogateKey"
#: Longer values are replaced in blocks of this many characters.
BLOCK = 64
#: Given names, by script and gender. A listed name is replaced by another of its own list.
GIVEN_NAMES = {
    ("latin", "female"): "Alice Anna Carmen Charlotte Clara Elena Emma Eva Greta Ines Julia Laura Lena Lucia Maria Marie Mary Nora Paula Rosa Sarah Sofia Susan Vera".split(),
    ("latin", "male"): "Adam Andre Carlos Daniel David Emil Felix Hans Hugo Ivan James Jean John Jorge Karl Louis Lucas Marco Martin Miguel Oscar Paul Peter Thomas".split(),
    ("cyrillic", "female"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга".split(),
    ("cyrillic", "male"): "Андрей Борис Виктор Иван Максим Олег Павел Сергей".split(),
}
TITLES = "Mrs Ms Miss Mr Dr Prof Professor Frau Herr Sra Señora Sr Señor Dra Mme Madame Monsieur Г-жа Г-н Κα Κυρία Κος Κύριος".split()
#: Letters that replace each other in other names, so that a surrogate can still be spoken. Letters
#: of other scripts are replaced within their part of the character table.
LETTER_KINDS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "àáâäèéêëìíîïòóôöùúûü", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "άέήίόύώ", "βγδζθκλμνξπρστφχψ"]
DIGITS, HEX = "0123456789", "0123456789abcdef"

_NAME = r"[^\W\d_a-zß-öø-ÿа-џά-ώ][^\W\d_]+"
# After "secret:" and "token:" a plain word is ordinary text.
_SECRET = r"""\b(?:(?i:password|passwd|pwd|api[_-]?key)["']?\s*[=:]|(?i:secret|token)["']?\s*(?:=|:(?=\s*["']?[a-z]*[^a-z\s"'.,;!?)])))"""
_TITLE = "|".join(TITLES)
_GIVEN = "|".join(n for names in GIVEN_NAMES.values() for n in names)
ENTITY = re.compile(
    rf"""(?P<email>(?<![\w.%+-])[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
    |(?P<cloud_key>\b(?:AKIA|ASIA)[A-Z0-9]{{16}}\b)
    |(?P<secret>{_SECRET}\s*["']?[^\s"']{{6,}})
    |(?P<hex_key>\b(?=[A-Fa-f]*\d)[A-Fa-f0-9]{{32,64}}\b)
    |(?P<address>(?<![\w.])(?:\d{{1,3}}\.){{3}}\d{{1,3}}(?![\w]|\.\d))
    |(?P<ssn>(?<![\w-])\d{{3}}-\d{{2}}-\d{{4}}(?![\w-]))
    |(?P<iban>\b[A-Z]{{2}}\d{{2}}(?:\ ?[A-Z0-9]{{4}}){{2,7}}(?:\ ?[A-Z0-9]{{1,3}})?\b)
    |(?P<phone>(?<![\w+])(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{3}}\)\ ?|\d{{3}}[ .-])\d{{3}}[ .-]?\d{{4}}(?!\w)|(?<!\w)\+\d{{1,3}}(?:[ .-]?\(?\d{{1,4}}\)?){{2,5}}(?![\w]))
    |(?P<card>(?<![\w-])\d(?:[ -]?\d){{12,18}}(?![\w-]))
    |(?P<name>\b(?=[^\W\da-z])(?:(?:(?:{_TITLE})\.?\ )*(?:(?:{_GIVEN})\ )+{_NAME}|(?:(?:{_TITLE})\.?\ )+{_NAME}(?:\ {_NAME})?))""",
    re.X,
)
#: A text without any of these holds no entity and is not searched further.
HINT = re.compile(rf"[@\d]|\b(?:AKIA|ASIA)|{_SECRET}|\b(?=[^\W\da-z])(?:(?:{_TITLE})\.?|{_GIVEN}) ")


@lru_cache(maxsize=1000)
def letters_near(letter: str) -> str:
    """The lower-case letters, or letters without case, among the 128 characters around one that ``LETTER_KINDS`` lacks."""
    first = ord(letter) & ~127
    near = (chr(c) for c in range(first, first + 128) if unicodedata.category(chr(c)) == unicodedata.category(letter))
    return "".join(c for c in near if c.isalpha() and c.upper().lower() == c and len(c.upper()) == 1 and not any(c in kind for kind in LETTER_KINDS))


def luhn_valid(digits: str) -> bool:
    """The check that payment card numbers pass."""
    doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def iban_check(text: str) -> int:
    """The check digits that a bank account number must have after its country."""
    moved = text[4:].replace(" ", "") + text[:2] + "00"
    return 98 - int("".join(str(int(c, 36)) for c in moved)) % 97


def session_key(spark: SparkSession) -> str:
    """The key from ``KEY_SETTING``. Where it is not set, a random one holds for this session:
    surrogates then agree within it, and nobody can undo them later."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, token_hex(32))
    return spark.conf.get(KEY_SETTING)


class Surrogates:
    """Keyed surrogates: for each kind and format a permutation of all values of that format.

    A permutation never gives two values the same surrogate, and always gives one value the same
    one, in every document and run with the same key. A surrogate that collides with a value it
    must not take, such as a card number that fails the check its original passes, is permuted
    again until it fits, which keeps both properties.
    """

    def __init__(self, key: str):
        self.key = key.encode()[:64]

    def _permuted(self, value: int, size: int, tweak: str) -> int:
        """The value's place after a keyed permutation of 0 to size-1 (a four-round Feistel network)."""
        half = (max(size - 1, 3).bit_length() + 1) // 2
        n_bytes = -(-half // 8)
        while True:
            left, right = value >> half, value & ((1 << half) - 1)
            for turn in range(4):
                seed = f"{tweak}:{size}:{turn}:".encode() + right.to_bytes(n_bytes)
                stream = b"".join(blake2b(seed + bytes([n]), key=self.key).digest() for n in range(-(-n_bytes // 64)))
                left, right = right, left ^ (int.from_bytes(stream[:n_bytes]) & ((1 << half) - 1))
            value = left << half | right
            if value < size:
                return value

    def spelled(self, text: str, tweak: str, alphabets: list[str], fits: Callable[[str], object] = len) -> str:
        """``text`` with each character of an alphabet replaced within it; others and the case stay.
        ``fits`` gives the same answer for the surrogate as for the text, if that is one block."""
        if len(text) > BLOCK:
            # A block's permutation depends on all text before it, so texts that differ stay different.
            before, parts = blake2b(tweak.encode(), digest_size=16), []
            for at in range(0, len(text), BLOCK):
                parts.append(self.spelled(text[at : at + BLOCK], before.hexdigest(), alphabets))
                before.update(text[at : at + BLOCK].encode("utf-8", "surrogatepass"))
            return "".join(parts)
        low = text.lower() if len(text.lower()) == len(text) else text
        kinds = [next((a for a in alphabets if c in a), "") for c in low]
        sizes = [(n, kind) for n, kind in enumerate(kinds) if kind]
        value = total = 0
        for n, kind in sizes:
            value, total = value * len(kind) + kind.index(low[n]), (total or 1) * len(kind)
        if total < 2:
            return text
        tweak, wanted = f"{tweak}:{'.'.join(k[:1] for k in kinds)}", fits(low)
        while True:
            value = self._permuted(value, total, tweak)
            rest, out = value, list(low)
            for n, kind in reversed(sizes):
                rest, at = divmod(rest, len(kind))
                out[n] = kind[at]
            if fits("".join(out)) == wanted:
                return "".join(c.upper() if old.isupper() else c for c, old in zip(out, text))

    def digits(self, text: str, tweak: str, keep: int, fits: Callable[[str], object] = len) -> str:
        """``text`` with its digits after the first ``keep`` replaced; the layout stays."""
        own = "".join(c for c in text if c in DIGITS)
        new = iter(own[:keep] + self.spelled(own[keep:], tweak, [DIGITS], lambda d: fits(own[:keep] + d)))
        return "".join(next(new) if c in DIGITS else c for c in text)

    def _name(self, name: str) -> str:
        for (script, gender), names in GIVEN_NAMES.items():
            if name in names:
                return names[self._permuted(names.index(name), len(names), f"{script} {gender}")]
        listed = {n.lower() for names in GIVEN_NAMES.values() for n in names}
        others = sorted({letters_near(c) for c in name.lower() if c.isalpha() and not any(c in kind for kind in LETTER_KINDS)})
        return self.spelled(name, "name", LETTER_KINDS + others, lambda n: n in listed)

    def _key(self, value: str) -> str:
        """A secret of the same characters; a hexadecimal one stays hexadecimal."""
        return self.spelled(value, "secret", [HEX] if set(value.lower()) <= set(HEX) else [DIGITS, "abcdefghijklmnopqrstuvwxyz"])

    def replace(self, kind: str, text: str) -> str:
        """The surrogate of one entity."""
        if kind == "email":
            local, _, domain = text.partition("@")
            labels, _, top = domain.rpartition(".")
            letters = [DIGITS, "abcdefghijklmnopqrstuvwxyz"]
            return f"{self.spelled(local, 'mailbox', letters)}@{self.spelled(labels, 'domain', letters)}.{top}"
        if kind == "address":
            parts = [int(p) for p in text.split(".")]
            if max(parts) > 255:
                return self.digits(text, "number", 0)
            return ".".join(map(str, self._permuted(int.from_bytes(bytes(parts)), 1 << 32, "address").to_bytes(4)))
        if kind == "phone":
            n = sum(c in DIGITS for c in text)
            return self.digits(text, "phone", max(n - 10, 2 if "+" in text and n < 11 else 0))
        if kind == "card":
            return self.digits(text, "card", 1, luhn_valid)
        if kind == "name":
            return " ".join(n if n.rstrip(".") in TITLES else self._name(n) for n in text.split(" "))
        if kind == "secret":
            head, value = re.fullmatch(r"""(\w[\w-]*["']?\s*[=:]\s*["']?)(.+)""", text, re.S).groups()
            return head + self._key(value)
        if kind == "hex_key":
            return self._key(text)
        keep = {"iban": 4, "cloud_key": 4}.get(kind, 0)
        out = text[:keep] + self.spelled(text[keep:], kind, [DIGITS, "abcdefghijklmnopqrstuvwxyz"])
        if kind == "iban":
            # The check digits are as far from the right ones as before, so a valid number stays valid.
            off = int(text[2:4]) - iban_check(text)
            out = f"{out[:2]}{(iban_check(out) + off) % 100:02}{out[4:]}"
        return out

    def clean(self, text: str) -> tuple[str, list[dict[str, str]]]:
        """The text with every entity replaced, and the kind and surrogate of each."""
        found: list[dict[str, str]] = []
        if not HINT.search(text):
            return text, found

        matches = list(ENTITY.finditer(text))
        names = {n for m in matches if m.lastgroup == "name" for n in m[0].split(" ") if n.rstrip(".") not in TITLES}
        mention = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(names)))})\b") if names else None
        parts, end = [], 0

        def swap(kind: str, value: str) -> str:
            found.append({"kind": kind, "surrogate": self.replace(kind, value)})
            return found[-1]["surrogate"]

        for match in matches:
            between = text[end : match.start()]
            parts += [mention.sub(lambda m: swap("name", m[0]), between) if mention else between, swap(match.lastgroup, match[0])]
            end = match.end()
        parts.append(mention.sub(lambda m: swap("name", m[0]), text[end:]) if mention else text[end:])
        return "".join(parts), found


def replace_private_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` as ``doc``, a struct of all its columns with the cleaned text, and ``entities``:
    kind and surrogate of each replaced value, in order.

    Found are e-mail and IPv4 addresses, phone, card, bank account and social security numbers,
    cloud and hexadecimal keys, values after words such as ``password=``, and names after a title or
    that begin with a listed given name. Every other mention of a found name in the same text is
    replaced too. A null text counts as empty, and values may have any length. Rows are handled one by
    one, so nothing is shuffled; equal values get equal surrogates everywhere because the key decides.
    """
    struct = F.struct(*[F.lit(None).cast("string").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(struct.alias("doc"), whole_text(text_col).alias("text"))
    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, text string, entities array<struct<kind:string,surrogate:string>>"
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("surrogate", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for batch in batches:
            texts, entities = [], []
            for value in batch["text"]:
                text, found = surrogates.clean(value.as_py())
                texts.append(text)
                entities.append(found)
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(texts, pa.string()), pa.array(entities, kinds)], ["doc", "text", "entities"])

    cleaned = rows.mapInArrow(run, schema)
    return cleaned.select(F.col("doc").withField(f"`{text_col}`", F.col("text")).alias("doc"), "entities")
