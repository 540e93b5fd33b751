"""Personal data replaced by made-up data of the same kind and form.

Emails, phone and card numbers, network addresses and names after a title are
found in every text, and so is every other mention of such a name in the same text.
Given names and surnames have surrogates of their own, so that 'Mr John Smith',
'Mr Smith' and 'Smith' stay one person. Each distinct one gets a surrogate from a keyed hash: digits
for digits, letters for letters of the same script, a name of the same gender.
The same person's data gets the same surrogate wherever and however it is
written; surrogates that two of them share, or that equal someone's real data,
are drawn again. Made-up names grow longer from draw to draw. Where real values fill
much of a short form, such as 1.2.3.4, all of that form trade places in a keyed cycle.
"""

from __future__ import annotations

import hashlib
import hmac
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linestats.llm.words import blocks
from linestats.sources.scratch import ensure_checkpoint_dir

#: Titles that tell a gender, and given names for it, by script.
MALE, FEMALE = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"), ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа")
GIVEN = {
    ("m", "latin"): ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leo", "Martin", "Oscar"),
    ("f", "latin"): ("Ada", "Berta", "Clara", "Diana", "Emma", "Flora", "Helena", "Irene", "Julia", "Laura", "Maria", "Olga"),
    ("m", "cyrillic"): ("Антон", "Борис", "Денис", "Егор", "Иван", "Олег", "Павел", "Роман"),
    ("f", "cyrillic"): ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Ольга", "Полина", "Раиса"),
}
#: Words that stand within names but stay as they are, and academic titles before them.
PARTICLES, DEGREES = {"von", "van", "der", "den", "de", "del", "della", "di", "da", "la", "le", "zu"}, {"Dr", "Prof"}
NAME_KINDS = ("given", "family", "initial")
SYLLABLES = {"latin": "ba de fi go ka lo mi na pe ro su ta ve wi zo", "cyrillic": "ба ве ги до ка ло ми на пе ро су та фи хо"}
PATTERNS = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]*[A-Za-z0-9]@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"),
    "address": re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"),
    "phone": re.compile(r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?|\(\d{2,4}\)[ .-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)"
        r"|(?<![\w+.-])(?:\d{3}[ .-]\d{3}[ .-]\d{4}|0\d(?:[ .-]\d{2}){4}|0\d{2,4}[ /-]\d{3,8}(?:[ -]\d{2,6})*)(?![\w-]|\.\d)"),
    "card": re.compile(r"(?<![\w.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![\w-])"),
    "number": re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
}
TITLE = re.compile(rf"\b({'|'.join(sorted(MALE + FEMALE, key=len, reverse=True))})\.?\s")
WORD = re.compile(r"[^\W\d_]+(?:['’-][^\W\d_]+)*")
WITHIN_NAME = re.compile(rf"\.?\s(?:(?:{'|'.join(sorted(PARTICLES))})\s)*")


def _titled_names(text: str) -> list[tuple[int, int, str, str]]:
    """The parts of all names that follow a title."""
    out = []
    for m in TITLE.finditer(text):
        parts, at = [], m.end()
        while w := WORD.match(text, at):
            word = re.sub("['’]s$", "", w[0])
            end = w.end()
            if word in DEGREES or len(word) == 1:
                end += text[end : end + 1] == "."
            if word in MALE + FEMALE or not (word[0].isupper() or word in PARTICLES):
                break
            if word not in PARTICLES and word not in DEGREES:
                parts.append((at, at + len(word), word))
            if word != w[0] or not text[end : end + 1].isspace():
                break
            at = end + 1
        for i, (begin, end, word) in enumerate(parts):
            low = word.casefold()
            if len(word) > 1:
                last = i == len(parts) - 1
                out.append((begin, end, "family" if last else "given", low if last else ("m " if m[1] in MALE else "f ") + low))
            elif re.match("[a-zа-я]", low):
                out.append((begin, end, "initial", low))
    return out


def _names(text: str) -> list[tuple[int, int, str, str]]:
    """The parts of names after a title and all other mentions of these parts."""
    found = {n[0]: n for n in _titled_names(text)}
    forms: dict[str, tuple[str, str]] = {}
    for begin, end, kind, common in sorted(found.values(), key=lambda n: n[2]):
        if kind != "initial":
            for w in (text[begin:end], text[begin:end].upper(), text[begin:end].title()):
                forms.setdefault(w, (kind, common))
    if forms:
        for m in WORD.finditer(text):
            word = m[0] if m[0] in forms else re.sub("['’]s$", "", m[0])
            if word in forms:
                found.setdefault(m.start(), (m.start(), m.start() + len(word), *forms[word]))
    return list(found.values())


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """Begin, end, kind and common form of all personal data, in order, none
    overlapping. Each part of a name is one entry."""
    out: list[tuple[int, int, str, str]] = []
    taken = bytearray(len(text))
    digits, at_sign = re.search(r"\d", text) is not None, "@" in text
    for kind, pattern in PATTERNS.items():
        if not (at_sign if kind == "email" else digits):
            continue
        for m in pattern.finditer(text):
            begin, end = m.span()
            common = m[0].lower() if kind in ("email", "address") else re.sub(r"\D", "", m[0])
            if not any(taken[begin:end]):
                taken[begin:end] = b"\x01" * (end - begin)
                out.append((begin, end, kind, common))
    return sorted(out + [n for n in _names(text) if not any(taken[n[0] : n[1]])])


def _count(text: str, found: list[dict]) -> int:
    """How many places were found; the parts of one name are one place."""
    joined = lambda a, b: a["kind"] in NAME_KINDS and b["kind"] in NAME_KINDS and WITHIN_NAME.fullmatch(text, a["end"], b["begin"])
    return len(found) - sum(bool(joined(a, b)) for a, b in zip(found, found[1:]))


def surrogate(key: bytes, kind: str, common: str, attempt: int) -> str:
    """A made-up value of the same form, decided by the key, the value and the attempt."""
    seed = hmac.new(key, f"{kind}\0{common}\0{attempt}".encode(), hashlib.sha256).digest()
    stream = int.from_bytes(hashlib.shake_256(seed).digest(2 * len(common) + 32 + attempt), "big")

    def draw(n: int) -> int:
        nonlocal stream
        stream, k = divmod(stream, n)
        return k

    if kind == "initial":
        return chr(1072 + draw(32)) if common > "z" else chr(97 + draw(26))
    if kind in ("given", "family"):
        script = "cyrillic" if re.search("[а-яё]", common) else "latin"
        syllables = SYLLABLES[script].split()
        more = lambda n: "".join(syllables[draw(len(syllables))] for _ in range(n))
        if kind == "family":
            return more(4 + attempt // 3)
        names = GIVEN[common[0], script]
        return names[draw(len(names))].casefold() + more((attempt + 1) // 2)
    if kind == "address":
        low = {1: (1, 9), 2: (10, 99), 3: (100, 255)}
        return ".".join(str(a + draw(b - a + 1)) for a, b in (low[len(p)] for p in common.split(".")))
    fixed = common.rfind(".") if kind == "email" else len(common)
    kept = 1 if kind in ("phone", "card") else 0
    swap = lambda c: str(draw(10)) if c.isdigit() else chr(97 + draw(26)) if c.isalpha() else c
    out = common[:kept] + "".join(swap(c) for c in common[kept:fixed]) + common[fixed:]
    return out[:-1] + str((int(out[-1]) - _luhn(out)) % 10) if kind == "card" and _luhn(common) == 0 else out


def _places(kind: str, common: str) -> list[tuple[str, int, int]]:
    """The parts of a value, each with its lowest value and how many it can take;
    those that stay as they are can take one."""
    if kind == "address":
        parts = [(p, 100, 156) if len(p) == 3 else (p, 0, 10 ** len(p)) for p in common.split(".")]
        return [x for p in parts for x in (p, (".", 0, 1))][:-1]
    if kind == "initial":
        return [(common, 0, 32 if common > "z" else 26)]
    fixed = common.rfind(".") if kind == "email" else len(common)
    kept = 1 if kind == "phone" else 0
    size = lambda i, c: 1 if not kept <= i < fixed else 10 if c.isdigit() else 26 if c.isalpha() else 1
    return [(c, 0, size(i, c)) for i, c in enumerate(common)]


def form(kind: str, common: str) -> tuple[str, float]:
    """What all values of one form share, and how many there can be. Names have
    no fixed form, and there are more card numbers than any table holds."""
    if kind in ("given", "family", "card"):
        return "", float("inf")
    places = _places(kind, common)
    shape = "".join(p if n == 1 else {10: "0", 26: "a", 32: "а", 100: "00", 156: "100"}[n] for p, _, n in places)
    return shape, float(math.prod(n for _, _, n in places))


def traded(key: bytes, kind: str, common: str) -> str:
    """The next value of the same form in a keyed cycle through all of them, so no
    two values get the same one and none gets itself."""
    places = _places(kind, common)
    size = math.prod(n for _, _, n in places)
    half = (max(size - 1, 1).bit_length() + 1) // 2
    mask = (1 << half) - 1
    secret = f"{kind}\0{form(kind, common)[0]}\0"

    def mixed(x: int, turns: range) -> int:
        """A keyed permutation of the numbers under ``size``; turns run backwards undo it."""
        while True:
            a, b = x >> half, x & mask
            for t in turns:
                if turns.step > 0:
                    a, b = b, a ^ _hashed(key, f"{secret}{t}\0{b}") & mask
                else:
                    a, b = b ^ _hashed(key, f"{secret}{t}\0{a}") & mask, a
            x = a << half | b
            if x < size:
                return x

    at = 0
    for p, low, n in places:
        at = at * n + (0 if n == 1 else ord(p) - 97 if n == 26 else ord(p) - 1072 if n == 32 else int(p) - low)
    at = mixed((mixed(at, range(7, -1, -1)) + 1) % size, range(8))
    out = []
    for p, low, n in reversed(places):
        at, k = divmod(at, n)
        out.append(p if n == 1 else chr(97 + k) if n == 26 else chr(1072 + k) if n == 32 else str(low + k).zfill(len(p)))
    return "".join(reversed(out))


def _hashed(key: bytes, text: str) -> int:
    return int.from_bytes(hmac.new(key, text.encode(), hashlib.sha256).digest(), "big")


def _luhn(digits: str) -> int:
    """The card checksum; 0 for a valid number."""
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10


def laid_over(written: str, kind: str, new: str) -> str:
    """The surrogate in the spacing and capitals of what it replaces."""
    if kind in NAME_KINDS:
        return new.upper() if len(written) > 1 and written.isupper() else re.sub(r"[^\W\d_]+", lambda m: m[0].capitalize(), new)
    if kind == "address":
        return new
    if kind == "email":
        return "".join(n.upper() if w.isupper() else n for w, n in zip(written, new))
    fresh = iter(new)
    return "".join(next(fresh) if c.isdigit() else c for c in written)


def replace_personal_data(documents: DataFrame, key: str, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """All rows and columns of ``documents`` with personal data replaced in
    ``text_col``, and in ``count_col`` how many places were.

    The same ``key`` gives the same surrogates for the same table. Null and
    empty texts stay as they are. A column already called ``count_col`` is replaced.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    secret = key.encode()
    documents = documents.drop(count_col)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "text"):
            found = {(kind, common) for t in b.column("text").to_pylist() if t for _, _, kind, common in find_entities(t)}
            columns = list(zip(*((*f, *form(*f)) for f in found))) or [[]] * 4
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.string(), pa.float64()))], ["kind", "common", "form", "size"])

    def cycled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            new = [traded(secret, k, c) for k, c in zip(b.column("kind").to_pylist(), b.column("common").to_pylist())]
            yield pa.record_batch([*b.columns, pa.array(new, pa.string())], ["kind", "common", "new"])

    entities = documents.select(F.col(text_col).alias("text")).mapInArrow(listed, "kind string, common string, form string, size double").distinct().checkpoint()
    # With at most a quarter of a form's values in use, draws keep finding free ones.
    full = entities.groupBy("kind", "form", "size").count().filter("count > size / 4").select("kind", "form").checkpoint()
    real = entities.select("kind", F.when(F.col("kind") == "given", F.expr("substring(common, 3)")).otherwise(F.col("common")).alias("new"))
    settled = None if full.isEmpty() else entities.join(full, ["kind", "form"], "left_semi").select("kind", "common").mapInArrow(cycled, "kind string, common string, new string").checkpoint()
    pending, attempt = entities.join(full, ["kind", "form"], "left_anti").select("kind", "common").checkpoint(), 0
    while not pending.isEmpty():

        def drawn(batches: Iterator[pa.RecordBatch], attempt: int = attempt) -> Iterator[pa.RecordBatch]:
            for b in batches:
                new = [surrogate(secret, k, c, attempt) for k, c in zip(b.column("kind").to_pylist(), b.column("common").to_pylist())]
                yield pa.record_batch([*b.columns, pa.array(new, pa.string())], ["kind", "common", "new"])

        tried = pending.mapInArrow(drawn, "kind string, common string, new string")
        free = tried.join(real if settled is None else real.union(settled.select("kind", "new")), ["kind", "new"], "left_anti")
        order = Window.partitionBy("kind", "new").orderBy("common")
        won = free.withColumn("_r", F.row_number().over(order)).filter("_r = 1").select("kind", "common", "new").checkpoint()
        settled = won if settled is None else settled.union(won)
        pending, attempt = pending.join(won, ["kind", "common"], "left_anti").checkpoint(), attempt + 1
    if settled is None:
        return documents.withColumn(count_col, F.lit(0).cast("long"))

    # Only texts with personal data travel to meet their surrogates.
    found_type = "array<struct<begin:int,end:int,kind:string,common:string>>"
    marked = documents.withColumn("_found", F.lit(None).cast(found_type))

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, text_col):
            at = b.schema.get_field_index("_found")
            rows = [[dict(zip(("begin", "end", "kind", "common"), f)) for f in find_entities(t)] if t else [] for t in b.column(text_col).to_pylist()]
            yield b.set_column(at, b.schema.field(at), pa.array(rows, b.schema.field(at).type))

    marked = marked.mapInArrow(marks, marked.schema)
    clean = marked.filter("size(_found) = 0").drop("_found").withColumn(count_col, F.lit(0).cast("long"))
    touched = marked.filter("size(_found) > 0").withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    places = touched.select("_row", F.inline("_found")).join(settled, ["kind", "common"])
    places = places.groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("begin", "end", "kind", "new"))).alias("_new"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, text_col):
            texts, counts = [], []
            for text, new in zip(b.column(text_col).to_pylist(), b.column("_new").to_pylist()):
                parts, upto = [], 0
                for p in new:
                    parts += [text[upto : p["begin"]], laid_over(text[p["begin"] : p["end"]], p["kind"], p["new"])]
                    upto = p["end"]
                texts.append("".join([*parts, text[upto:]]))
                counts.append(_count(text, new))
            at = b.schema.get_field_index(text_col)
            b = b.set_column(at, b.schema.field(at), pa.array(texts, b.schema.field(at).type)).drop_columns(["_new"])
            yield pa.record_batch([*b.columns, pa.array(counts, pa.int64())], [*b.schema.names, count_col])

    replaced = touched.drop("_found").join(places, "_row").drop("_row").mapInArrow(written, clean.schema)
    return clean.union(replaced)


def document_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with surrogates for personal data."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(documents, key="corpus")
