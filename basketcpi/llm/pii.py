"""Personal data in text: fixed formats first, then identifiers found by their context.

Four kinds have a fixed format: e-mail addresses, IP addresses, payment cards
and phone numbers. Secrets, such as access tokens, have none; their seeds are
mixed strings of letters and digits assigned to a name like ``token``. All these
are the seed entities of a bootstrapped extraction. The words around a seed form lexical patterns; the patterns and the
strings they surround make a bipartite graph, which Spark scores in turns:

* a pattern is trusted for a kind by the share of its distinct instances that
  are known to be of that kind;
* an unseen identifier-like string is accepted when the trusted patterns around
  it leave little doubt.

Accepted strings count as known in the next turn. In the end every known string
is an identifier wherever it stands, also where the fixed format misses it, such
as a card number right behind another number. All statistics cover all
documents. Only aggregated edges are shuffled, never texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcpi.llm.common import stored

KINDS = ("email", "ip", "card", "phone", "secret")
SECRET = KINDS.index("secret")

# Patterns need this many distinct known instances, and this share of all
# their instances, before they may discover anything.
MIN_SUPPORT = 5.0
MIN_CONFIDENCE = 0.7
MIN_SCORE = 0.8
TURNS = 3

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
# A run of digits that no dot follows cannot start an address further right,
# so matches start only where a run of digits starts.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]")
TOKEN_END = re.compile(r"[\s,;:\"'<>()\[\]=]|\Z")
DELIMITERS = frozenset(" \t\n\r\f\v,;:\"'<>()[]=")
# Digit groups that are written apart, such as those of a phone number, between delimiters.
GROUPS = re.compile(
    r"(?<![^\s,;:\"'<>()\[\]=])\(?[0-9]++(?:[ ().-]{1,3}[0-9]++)+(?=\)?[.!?]*(?:[\s,;:\"'<>()\[\]=]|\Z))"
)
# A name and a sign that assign what follows, such as ``token = "``.
ASSIGNED = re.compile(r"([A-Za-z][A-Za-z0-9_-]{0,40})[\"']?\s{0,4}[=:]\s{0,4}[\"']?\Z")
SECRET_NAME = re.compile(r"(?:token|secret|password|passwd|api[_-]?key|access[_-]?key|private[_-]?key|credentials?)\Z", re.I)
# Lengths from which a mixed string may be a secret, and from which its name alone proves it.
SECRET_CHARS, SEED_CHARS = 8, 16
WORD = re.compile(r"\S+")
CONTEXT_CHARS = 80

SPANS = "array<struct<kind:int,start:int,end:int>>"
SCHEMA = (
    f"doc_id bigint, base {SPANS}, "
    "mentions array<struct<kind:int,start:int,end:int,instance:string,patterns:array<string>>>, base_sha256 string"
)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from each ``@`` so that long runs stay linear."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done:
            window = text[max(done, start - 256):start]
            run = len(window) - next((m.end() for m in reversed(list(NOT_LOCAL.finditer(window)))), 0)
            start -= run
            if run < len(window):
                break
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            yield start, match.end()
            done = match.end()
        else:
            done = at + 1
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def fixed_format_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of every fixed-format match, by kind and then start.

    Matches are leftmost and non-overlapping within a kind. One that fails its
    check (part over 255, Luhn digit, digit count) is dropped without a retry.
    """
    spans = [(0, s, e) for s, e in _emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m.group().split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            spans.append((1, m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, m.start(), m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= sum(c in "0123456789" for c in m.group()) <= 15:
                spans.append((3, m.start(), m.end()))
    return spans


def _identifier_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Tokens that hold a digit or an ``@``, without closing punctuation."""
    done = 0
    while mark := MARK.search(text, done):
        start = mark.start()
        while start > done and text[start - 1] not in DELIMITERS:
            start -= 1
        done = TOKEN_END.search(text, mark.end()).start()
        yield start, start + len(text[start:done].rstrip(".!?"))


def _digits(text: str) -> int:
    return sum(c in "0123456789" for c in text)


def _mixed(text: str, start: int, end: int) -> bool:
    """Whether a span is long enough for a secret and holds letters; candidates hold a digit or an ``@``."""
    return end - start >= SECRET_CHARS and any(c.isalpha() for c in text[start:end])


def _assigned_to(text: str, start: int) -> str | None:
    """The name that the string at ``start`` is assigned to, if any."""
    if text[max(0, start - 6):start].rstrip("\"' \t\n")[-1:] not in ("=", ":"):
        return None
    match = ASSIGNED.search(text, max(0, start - CONTEXT_CHARS), start)
    return match[1].lower() if match else None


def _seed_kind(text: str, start: int, end: int) -> int | None:
    """``SECRET`` for a credential-like string that its name proves to be one."""
    if end - start < SEED_CHARS or not _mixed(text, start, end) or "@" in text[start:end]:
        return None
    name = _assigned_to(text, start)
    return SECRET if name and SECRET_NAME.search(name) else None


def _candidates(text: str, base: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, bool]]:
    """``(start, end, whole)`` of what may be an identifier and overlaps no ``base`` span.

    Digit groups written apart are one candidate. The tokens in it are not
    ``whole``: they count only if they are known from elsewhere.
    """
    taken = sorted((s, e) for _, s, e in base)

    def free(spans: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
        i = 0
        for s, e in spans:
            while i < len(taken) and taken[i][1] <= s:
                i += 1
            if i == len(taken) or taken[i][0] >= e:
                yield s, e

    runs = [(s, e) for s, e in free(m.span() for m in GROUPS.finditer(text)) if _digits(text[s:e]) >= 5]
    for s, e in runs:
        yield s, e, True
    i = 0
    for s, e in free(_identifier_tokens(text)):
        while i < len(runs) and runs[i][1] <= s:
            i += 1
        inside = i < len(runs) and runs[i][0] < e
        likely = _digits(text[s:e]) >= 5 or "@" in text[s + 1:e - 1] or (_mixed(text, s, e) and _assigned_to(text, s))
        if likely and not (inside and runs[i] == (s, e)):
            yield s, e, not inside


def _patterns(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns around a span: two words before it, one on either side, and the name it is assigned to."""
    before = [re.sub(r"\d", "0", w.lower()) for w in WORD.findall(text[max(0, start - CONTEXT_CHARS):start])[-2:]]
    after = WORD.search(text, end, end + CONTEXT_CHARS)
    out = []
    if len(before) == 2:
        out.append(f"{before[0]} {before[1]} _")
    if before and after:
        out.append(f"{before[-1]} _ {re.sub(r'[0-9]', '0', after.group().lower())}")
    if name := _assigned_to(text, start):
        out.append(f"{name} = _")
    return out


def _scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
            base = fixed_format_spans(text)
            mentions = [(k, s, e, text[s:e].lower(), _patterns(text, s, e)) for k, s, e in base]
            mentions += [
                (_seed_kind(text, s, e), s, e, text[s:e].lower(), _patterns(text, s, e) if whole else [])
                for s, e, whole in _candidates(text, base)
            ]
            listed = ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in base)
            rows.append((doc_id, base, mentions, hashlib.sha256(listed.encode()).hexdigest()))
        out = pd.DataFrame(rows, columns=["doc_id", "base", "mentions", "base_sha256"])
        out["doc_id"] = out["doc_id"].astype("Int64")
        out["base"] = [[dict(zip(("kind", "start", "end"), x, strict=True)) for x in v] for v in out["base"]]
        names = ("kind", "start", "end", "instance", "patterns")
        out["mentions"] = [[dict(zip(names, x, strict=True)) for x in v] for v in out["mentions"]]
        yield out


def discover(mentions: DataFrame, turns: int = TURNS) -> DataFrame:
    """``(instance, kind, score)`` of seeds and of strings that trusted patterns prove to be identifiers.

    ``mentions`` has ``instance``, ``patterns`` and ``kind``, which is set for seeds.
    """
    edges = stored(
        mentions.select("instance", "kind", F.explode("patterns").alias("pattern"))
        .groupBy("pattern", "instance").agg(F.max("kind").alias("kind")),
        "pii-edges",
    )
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("instances"))
    seeds = edges.where("kind is not null").select("instance", "kind", F.lit(1.0).alias("score")).distinct()
    unseen = edges.where("kind is null").select("pattern", "instance")
    known = seeds
    for _ in range(turns):
        trusted = (
            edges.select("pattern", "instance").join(known, "instance")
            .groupBy("pattern", "kind").agg(F.sum("score").alias("support"))
            .where(F.col("support") >= MIN_SUPPORT)
            .join(sizes, "pattern")
            .select("pattern", "kind", (F.col("support") / F.col("instances")).alias("confidence"))
            .where(F.col("confidence") >= MIN_CONFIDENCE)
        )
        doubt = F.sum(F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-6))))
        found = (
            unseen.join(trusted, "pattern")
            .groupBy("instance", "kind").agg((1 - F.exp(doubt)).alias("score"))
            .groupBy("instance").agg(F.max(F.struct("score", "kind")).alias("best"))
            .select("instance", "best.kind", "best.score")
            .where(F.col("score") >= MIN_SCORE)
        )
        known = seeds.unionByName(found)
    # Seeds without words around them are in no edge, but known all the same.
    exact = mentions.where("kind is not null").groupBy("instance").agg(F.min("kind").alias("kind"), F.lit(1.0).alias("score"))
    return exact.unionByName(found.join(exact, "instance", "left_anti"))


def _beyond_base() -> Column:
    """Mentions that no fixed format finds."""
    return F.col("kind").isNull() | (F.col("kind") == SECRET)


def _outermost(spans: pd.Series) -> pd.Series:
    """Each row's spans in order, without those that lie in another."""
    out = []
    for row in spans:
        kept, done = [], 0
        for x in sorted(row, key=lambda x: (x["start"], -x["end"])):
            if x["end"] > done:
                kept.append(x)
                done = x["end"]
        out.append(kept)
    return pd.Series(out, dtype=object)


def find_identifiers(docs: DataFrame, turns: int = TURNS) -> DataFrame:
    """Every document's personal data: ``doc_id, base, found, base_sha256``.

    ``base`` and ``found`` are arrays of ``(kind, start, end)`` in code points
    with an exclusive end; ``kind`` indexes :data:`KINDS`. ``found`` holds what
    only the context or another mention gave away, secrets included, and never overlaps ``base``. A null text is an
    empty one. Repeated rows and repeated or null ids each keep their own row;
    other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    scanned = stored(
        texts.mapInPandas(_scan, SCHEMA).withColumn("row", F.monotonically_increasing_id()), "pii-mentions"
    )
    mentions = scanned.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    found = (
        mentions.where(_beyond_base()).drop("kind", "patterns")
        .join(discover(mentions, turns).select("instance", "kind"), "instance")
        .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("found"))
        .withColumn("found", F.pandas_udf(_outermost, SPANS)("found"))
    )
    none = F.array().cast(SPANS)
    return (
        scanned.drop("mentions").join(found, "row", "left").drop("row")
        .withColumn("found", F.coalesce("found", none))
    )


def mask_identifiers(docs: DataFrame) -> DataFrame:
    """The documents with each identifier in ``text`` replaced by its kind in brackets.

    Fixed-format matches are replaced in place, in one pass without a shuffle of
    texts; strings that context or another mention gave away are replaced wherever the
    accepted string stands as a whole token. All rows and columns stay, whatever the
    columns are called, and rows without an id are masked like others. A null text stays null.
    """
    # What is found depends on the text alone, so rows that share this key share their findings.
    key = F.xxhash64(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")))
    scanned = stored(
        docs.select(key.alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .mapInPandas(_scan, SCHEMA).select("doc_id", F.explode("mentions").alias("m")).select("doc_id", "m.*"),
        "pii-mask",
    )
    found = (
        scanned.where(_beyond_base()).join(discover(scanned).select("instance", F.col("kind").alias("k")), "instance")
        .groupBy(F.col("doc_id").alias("key")).agg(F.collect_set(F.struct("instance", F.col("k").alias("kind"))).alias("found"))
    )

    def mask(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([_masked(t, f) for t, f in zip(texts, found, strict=True)], dtype=object)

    masked = F.pandas_udf(mask, "string")("doc.text", "found")
    return (
        docs.select(key.alias("key"), F.struct(*docs.columns).alias("doc")).join(found, "key", "left")
        .select(*(masked.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
    )


def _masked(text: str | None, found) -> str | None:
    if text is None:
        return None
    base = fixed_format_spans(text)
    spans = [(s, e, k) for k, s, e in base]
    known = {x["instance"]: x["kind"] for x in found} if found is not None else {}
    if known:
        for s, e, _ in _candidates(text, base):
            if text[s:e].lower() in known:
                spans.append((s, e, known[text[s:e].lower()]))
    out, done = [], 0
    for s, e, k in sorted(spans, key=lambda x: (x[0], -x[1])):
        if s >= done:
            out += [text[done:s], f"[{KINDS[k]}]"]
        done = max(done, e)
    return "".join(out) + text[done:]
