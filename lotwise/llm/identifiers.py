"""Personal data: well-formed identifiers, and further ones found by the words that stand before them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.hashing import chunks
from lotwise.llm.storage import saved

KINDS = ("email", "ip", "card", "phone", "key")
#: A pattern is trusted once this many known identifiers, and this share of all its values, follow it.
MIN_KNOWN_VALUES = 5
MIN_CONFIDENCE = 0.6

LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What an identifier of unknown form looks like: a long token; those without a digit are left out.
VALUE = re.compile(r"[A-Za-z0-9_+/@.-]{8,}")
#: Longer values are compared by their digest, so that the pattern graph stays small.
MAX_PLAIN_VALUE = 64
MARKS = "_+/@.-"
#: Forms of access keys that are certain wherever they stand.
SEED_KEY = re.compile(r"(?<![A-Za-z0-9])(?:(?=[0-9a-f]*[a-f])(?=[0-9a-f]*[0-9])[0-9a-f]{32,}|AKIA[0-9A-Z]{16}"
                      r"|gh[pousr]_[A-Za-z0-9]{36})(?![A-Za-z0-9])")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each @, so that long runs of letters are read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL_END.match(text[start - 1]):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def formed_identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every email, IPv4 address, payment card and phone number, sorted."""
    found = [(s, 0, e) for s, e in _emails(text)]
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if all(len(n) < 4 and int(n or 0) < 256 for n in (p.lstrip("0") for p in m[0].split(".")))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and _luhn(digits):
                    found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def _context(text: str, start: int) -> str:
    """The two words before a position with the marks between, in lower case."""
    words = text[max(0, start - 60) : start].lower().rsplit(None, 3)
    attached = not text[start - 1 : start].isspace() and start > 0
    return " ".join(words[-3 if attached else -2 :])


def _compared(value: str) -> str:
    """The value without the marks around it; a long one's digest, with a mark that no value has."""
    value = value.strip(MARKS)
    return value if len(value) <= MAX_PLAIN_VALUE else "#" + sha256(value.encode()).hexdigest()


def _values(text: str, formed: list[tuple[int, int, int]]) -> list[tuple[str, str, int | None, int | None, bool]]:
    """(context, value, start, end, known) of everything that may be an identifier.

    Well-formed identifiers have no start and end here, as they need no discovery. A value is
    compared without the marks around it, so that it is the same in the middle and at the end of a
    sentence.
    """
    keys = {(m.start(), m.end()) for m in SEED_KEY.finditer(text)}
    found = [(_context(text, s), _compared(text[s:e]), s, e, True) for s, e in sorted(keys)]
    found += [(_context(text, s), text[s:e].lower(), None, None, True) for s, _, e in formed]
    if not DIGIT.search(text):
        return found
    at, covered = 0, 0
    for m in VALUE.finditer(text):
        if not DIGIT.search(m[0]):
            continue
        start, end = m.start(), m.start() + len(m[0].rstrip("."))
        while at < len(formed) and formed[at][0] < end:
            covered = max(covered, formed[at][2])
            at += 1
        if covered <= start and (start, end) not in keys:
            found.append((_context(text, start), _compared(m[0]), start, end, False))
    return found


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
VALUES = pa.list_(pa.struct([("context", pa.string()), ("value", pa.string()), ("start", pa.int64()),
                             ("end", pa.int64()), ("known", pa.bool_())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        formed = [formed_identifiers(t) for t in texts]
        values = [_values(t, f) for t, f in zip(texts, formed)]
        named = lambda rows, kind: pa.array([[dict(zip(kind.value_type.names, x)) for x in r] for r in rows], kind)
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc"), named(formed, SPANS),
                                          named(values, VALUES)], names=["row", "doc", "formed", "candidates"])


def discovered(graph: DataFrame) -> DataFrame:
    """The values that follow trusted contexts, from (context, value, known) edges.

    Each round scores every context by the share of its values that are known identifiers, then
    counts all values of trusted contexts as known, which may raise other contexts. A trusted
    context stays trusted, so the rounds end when their number no longer grows.
    """
    graph = saved(graph.groupBy("context", "value").agg(F.max("known").alias("known")))
    values, before = graph.where(F.lit(False)).select("value"), 0
    while True:
        known = F.count_if("known")
        trusted = saved(graph.groupBy("context").agg(known.alias("n"), (known / F.count("*")).alias("confidence")).where(
            (F.col("n") >= MIN_KNOWN_VALUES) & (F.col("confidence") >= MIN_CONFIDENCE)).select("context"))
        now = trusted.count()
        if now == before:
            return values
        before = now
        values = saved(graph.join(trusted, "context", "left_semi").select("value").distinct())
        graph = saved(graph.join(values.withColumn("found", F.lit(True)), "value", "left").select(
            "context", "value", (F.col("known") | F.coalesce("found", F.lit(False))).alias("known")))


def find_identifiers(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return key, ``formed`` and ``found``: arrays of (start, kind, end) in code points, sorted.

    ``formed`` has the emails, IPv4 addresses, payment cards and phone numbers that pass their
    checks. These and well-known forms of access keys are seeds: the words before them become
    patterns, and patterns that mostly precede known identifiers reveal others. ``found`` lists as
    keys (kind 4 in ``KINDS``) all access keys of well-known form and every place of the revealed
    values, whatever stands before them. Its spans may overlap each other and those of ``formed``.

    Rows with equal or null keys are searched one by one. A null text has no spans; other columns
    are ignored.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("doc"), F.col(text).alias("text"))
    kind = docs.schema["doc"].dataType.simpleString()
    scanned = saved(docs.mapInArrow(_scan, f"""row long, doc {kind}, formed array<struct<start:long,kind:int,end:long>>,
        candidates array<struct<context:string,value:string,start:long,end:long,known:boolean>>"""))
    values = scanned.select("row", F.inline("candidates"))
    revealed = discovered(values.where("context != ''").select("context", "value", "known"))
    placed = values.where("start is not null")
    new = placed.where("known").unionByName(placed.where("not known").join(revealed, "value", "left_semi").select(
        placed.columns)).groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", F.lit(4).alias("kind"), "end"))).alias("found"))
    empty = F.array().cast("array<struct<start:long,kind:int,end:long>>")
    return scanned.drop("candidates").join(new, "row", "left").select(
        F.col("doc").alias(key), "formed", F.coalesce("found", empty).alias("found"))


def redact(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace every identifier in the text by its kind, such as ``<email>``; all columns and rows stay.

    The key must be unique and not null.
    """
    spans = find_identifiers(docs, key, text).select(F.col(key).alias("_key"), F.concat("formed", "found").alias("_spans"))
    spans = spans.where(F.size("_spans") > 0)
    at = docs.columns.index(text)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).to_pylist()
            for i, spans in enumerate(batch.column("_spans").to_pylist()):
                parts, end = [], 0
                for s in sorted(spans or (), key=lambda s: (s["start"], -s["end"])):
                    if s["start"] >= end:
                        parts += [texts[i][end : s["start"]], f"<{KINDS[s['kind']]}>"]
                    end = max(end, s["end"])
                if parts:
                    texts[i] = "".join(parts) + texts[i][end:]
            batch = batch.set_column(at, text, pa.array(texts, batch.column(text).type))
            yield batch.select([c for c in batch.schema.names if c not in ("_key", "_spans")])

    joined = docs.join(spans, docs[key] == spans["_key"], "left")
    return joined.mapInArrow(replace, docs.schema)


def document_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers of every document: counts by kind, all spans, and a digest of the well-formed ones."""
    found = find_identifiers(spark.read.parquet(f"{root}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda i: F.size(F.filter("formed", lambda s: s["kind"] == i)).cast("long").alias(f"n_{KINDS[i]}")
    return found.select("doc_id", *map(count, range(4)), F.sha2(listed(F.col("formed")), 256).alias("base_sha256"),
                        listed(F.sort_array(F.concat("formed", "found"))).alias("spans"))
