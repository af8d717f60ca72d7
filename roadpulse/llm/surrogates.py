"""Personal data replaced by surrogates of the same type and form.

Every detected entity gets one surrogate, fixed by a secret key, so equal
entities stay equal across all texts. Numbers, addresses and secrets are permuted
within the set of strings of the same form (a Feistel network over the letters
and digits), which keeps different entities different. Each word of a name gets a
made-up one of the same script, given names also of the same gender, so a person
keeps one surrogate whether called by the whole name or a part of it. As two names
could meet in one surrogate, and any surrogate could be another text's real
entity, both are checked over the whole corpus and the later entity is drawn again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import stored

# Most entities that may need another draw; their expected number is far below one.
REDRAWN = 1_000_000

EMAIL = re.compile(r"[\w.+-]*\w@\w[\w-]*(?:\.\w[\w-]*)+")
NUMBERS = re.compile(
    r"(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\w|\.\d))"
    r"|(?P<secret>(?<!\w)(?=[a-fA-F]*\d)[0-9a-fA-F]{32,}(?!\w))"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<card>(?<![\w.])(?:\d{13,19}|\d{4}([ -])\d{4}\5\d{4}\5\d{1,7})(?!\w))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<phone>(?<!\w)\+?\d{0,3}[ .-]?\(?\d{2,4}\)?[ .-]\d{3,4}[ .-]\d{3,4}(?![\w-]))"
)
# Forms of address, by the gender they tell.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra"],
    "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Don"],
    "n": ["Dr", "Prof"],
}
GENDER = {t: g for g, titles in TITLES.items() for t in titles}
PERSON = re.compile(rf"\b(?P<title>{'|'.join(GENDER)})\.? (?P<name>[^\W\d_a-zà-ÿ][^\W\d_]+(?:[ -][^\W\d_a-zà-ÿ][^\W\d_]+){{0,2}})")
# Given names of surrogates, by gender and script.
GIVEN = {
    ("f", "latin"): ["Anna", "Clara", "Elena", "Emma", "Julia", "Laura", "Maria", "Nina", "Olivia", "Sofia"],
    ("m", "latin"): ["Adam", "Daniel", "David", "Felix", "Jonas", "Leon", "Martin", "Oscar", "Paul", "Simon"],
    ("n", "latin"): ["Alex", "Charlie", "Kim", "Luca", "Noa", "Robin", "Sam", "Sascha", "Toni", "Yael"],
    ("f", "cyrillic"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"],
    ("m", "cyrillic"): ["Антон", "Борис", "Иван", "Лев", "Максим", "Олег", "Павел", "Роман"],
    ("n", "cyrillic"): ["Женя", "Саша", "Слава", "Валя"],
}
SYLLABLES = {
    "latin": ["ba", "den", "fi", "gor", "hal", "jo", "kel", "lin", "mar", "nes", "or", "pet", "ra", "sol", "tan", "ver"],
    "cyrillic": ["ба", "ден", "фи", "гор", "хал", "жо", "кел", "лин", "мар", "нес", "ор", "пет", "ра", "сол", "тан", "вер"],
}


def _numbers(key: bytes, *parts: object, count: int) -> list[int]:
    """``count`` keyed pseudo-random numbers that depend on all ``parts``."""
    seed = hashlib.blake2b(repr(parts).encode(), key=key, digest_size=32).digest()
    stream = seed if count <= 4 else hashlib.shake_256(seed).digest(8 * count)
    return [int.from_bytes(stream[8 * i : 8 * i + 8], "big") for i in range(count)]


def permute(values: list[int], radices: list[int], key: bytes, form: str) -> list[int]:
    """A keyed one-to-one mapping of all value lists with these radices: each half in turn is shifted by the other."""
    half = len(values) // 2
    left, right = values[:half], values[half:]
    radix_left, radix_right = radices[:half], radices[half:]
    for turn in range(8):
        if turn % 2:
            left = [(v + x) % r for v, x, r in zip(left, _numbers(key, form, turn, right, count=len(left)), radix_left)]
        else:
            right = [(v + x) % r for v, x, r in zip(right, _numbers(key, form, turn, left, count=len(right)), radix_right)]
    return left + right


def _by_form(kind: str, text: str, key: bytes) -> str:
    """Letters and digits permuted among their own kind; marks, case and letters of other scripts stay."""
    digits, letters = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    low = text.lower() if len(text.lower()) == len(text) else text
    sets = ["0123456789abcdef" if kind == "secret" else digits if c in digits else letters if c in letters else "" for c in low]
    if kind == "email":
        sets[low.rindex(".") :] = [""] * (len(low) - low.rindex("."))
    if kind == "iban":
        sets[:2] = ["", ""]
    if kind == "phone" and text.startswith("+"):
        for i in range(1, re.match(r"\+\d*", text).end()):
            sets[i] = ""
    at = [i for i, s in enumerate(sets) if s]
    form = kind + "".join("?" if s else c for s, c in zip(sets, low))
    out = list(low)
    for i, v in zip(at, permute([sets[i].index(low[i]) for i in at], [len(sets[i]) for i in at], key, form)):
        out[i] = sets[i][v]
    return "".join(c.upper() if t.isupper() else c for c, t in zip(out, text))


def surrogate(kind: str, entity: str, key: bytes, draw: int = 0) -> str:
    """The replacement for an entity; a later ``draw`` gives another one."""
    own = key if not draw else hashlib.blake2b(str(draw).encode(), key=key, digest_size=32).digest()
    if kind == "ip":
        return ".".join(map(str, permute([int(x) for x in entity.split(".")], [256] * 4, own, kind)))
    if not kind.startswith("name"):
        return _by_form(kind, entity, own)
    script = "cyrillic" if re.search(r"[Ѐ-ӿ]", entity) else "latin"
    first, *draws = _numbers(own, kind, entity, count=10)
    made = "".join(SYLLABLES[script][x % 16] for x in draws)
    if kind == "name family":
        return made.capitalize()
    given = GIVEN[kind[-1], script]
    return given[first % len(given)] + made


def _name_parts(name: str, kinds: dict[str, str]) -> list[tuple[str, str]]:
    return [(kinds.get(w, ""), w) for w in re.split(r"([ -])", name)]


def entities(text: str) -> list[tuple[int, int, list[tuple[str, str]]]]:
    """(start, end, parts) of the entities in order; where two overlap, the one that starts first.

    A part is (kind, string); the marks between the words of a name have no kind.
    Once a form of address has told a name, its words are found all over the text.
    """
    found = []
    if "@" in text:
        found += [(m.start(), m.end(), "email") for m in EMAIL.finditer(text)]
    if re.search(r"\d\D{0,2}\d", text):
        found += [(m.start(), m.end(), m.lastgroup if m.lastgroup else "card") for m in NUMBERS.finditer(text)]
    kinds: dict[str, str] = {}
    for m in PERSON.finditer(text):
        *given, family = re.split("[ -]", m["name"])
        kinds.setdefault(family, "name family")
        for word in given:
            # A form of address that tells the gender counts more than one that doesn't.
            if kinds.get(word, "name family") in ("name family", "name n"):
                kinds[word] = "name " + GENDER[m["title"]]
    if kinds:
        word = "|".join(sorted(map(re.escape, kinds), key=len, reverse=True))
        found += [(m.start(), m.end(), "name") for m in re.finditer(rf"\b(?:{word})(?:[ -](?:{word}))*\b", text)]
    out, end = [], 0
    for a, b, kind in sorted(found):
        if a >= end:
            out.append((a, b, _name_parts(text[a:b], kinds) if kind == "name" else [(kind, text[a:b])]))
            end = b
    return out


def _same(kind: str, entity: str) -> str:
    """What two mentions of one entity share."""
    return entity if kind.startswith("name") else entity.lower()


def _redrawn(docs: DataFrame, text_col: str, key: bytes) -> tuple[dict[tuple[str, str], int], dict[str, str]]:
    """The draw for each entity whose surrogate belongs to, or is, another entity; and the kind of each given name that texts disagree on."""

    def distinct(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            seen = {(k, _same(k, e)) for t in part.t.dropna() for _, _, parts in entities(t) for k, e in parts if k}
            yield pd.DataFrame([(k, e, _same(k, surrogate(k, e, key))) for k, e in seen], columns=["kind", "entity", "made"])

    kinds = "kind string, entity string, made string"
    known = stored(docs.select(F.col(text_col).alias("t")).mapInPandas(distinct, kinds).groupBy("kind", "entity").agg(F.first("made").alias("made")), "entities")
    given = known.where("kind like 'name _'").groupBy("entity").agg(F.collect_set("kind").alias("kinds")).where("size(kinds) > 1").limit(REDRAWN + 1).collect()
    if len(given) > REDRAWN:
        raise ValueError("too many given names of several genders")
    # One gender if only one is told, else none.
    settled = {r.entity: told.pop() if len(told := set(r.kinds) - {"name n"}) == 1 else "name n" for r in given}
    if settled:
        one = docs.sparkSession.createDataFrame([(k, e, surrogate(k, e, key)) for e, k in settled.items()], kinds)
        others = known.join(one.select("entity"), (known.entity == one.entity) & known.kind.like("name _"), "left_anti")
        known = stored(others.unionByName(one), "entities")
    draws: dict[tuple[str, str], int] = {}
    table = known
    for draw in range(1, 20):
        shared = table.groupBy("made").agg(F.min("entity").alias("first"), F.countDistinct("entity").alias("n")).where("n > 1").select("made", "first")
        again = table.join(shared, "made").where("entity != first").select("kind", "entity")
        real = table.join(known.select(F.col("entity").alias("made")).distinct(), "made").select("kind", "entity")
        rows = again.union(real).distinct().limit(REDRAWN + 1).collect()
        if not rows:
            return draws, settled
        if len(rows) > REDRAWN:
            raise ValueError("too many surrogates collide; names need more syllables")
        draws |= {(r.kind, r.entity): draw for r in rows}
        redo = docs.sparkSession.createDataFrame([(r.kind, r.entity, _same(r.kind, surrogate(r.kind, r.entity, key, draw))) for r in rows], kinds)
        table = stored(table.join(redo.select("kind", "entity"), ["kind", "entity"], "left_anti").unionByName(redo), "entities")
    raise ValueError("surrogates still collide after 20 draws")


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = "n_entities") -> DataFrame:
    """``docs`` with every entity in ``text_col`` replaced, and their number in ``count_col`` if that is named.

    Entities: e-mail and IPv4 addresses, phone, card, bank account and social
    security numbers, secrets of at least 32 hexadecimal digits, and names told by
    a form of address, with their further mentions in that text. Texts without any stay as they are; null stays null with 0
    entities. All rows and other columns stay; a column named ``count_col`` is
    replaced.
    """
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()
    draws, settled = _redrawn(docs, text_col, secret)

    def replaced(kind: str, entity: str) -> str:
        if not kind:
            return entity
        if kind.startswith("name") and kind != "name family":
            kind = settled.get(entity, kind)
        return surrogate(kind, entity, secret, draws.get((kind, _same(kind, entity)), 0))

    @F.pandas_udf("struct<text: string, n: int>")
    def replace(texts: pd.Series) -> pd.DataFrame:
        out, counts = [], []
        for text in texts:
            spans = entities(text) if text else []
            parts, at = [], 0
            for a, b, entity in spans:
                parts += [text[at:a], *(replaced(*e) for e in entity)]
                at = b
            out.append("".join([*parts, text[at:]]) if spans else text)
            counts.append(len(spans))
        return pd.DataFrame({"text": pd.Series(out, dtype=object), "n": counts})

    made = docs.withColumn("_made", replace(F.col(text_col)))
    new = {text_col: F.col("_made.text")} | ({count_col: F.col("_made.n")} if count_col else {})
    return made.withColumns(new).drop("_made")
