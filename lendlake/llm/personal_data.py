"""Personal data in text: spans found by patterns, and further ones accepted by a model trained without labels.

Strict patterns settle the clear cases.  Looser patterns propose further
candidates, and five labelers vote on every candidate, strict or loose: its
form, its check digits or ranges, a gazetteer, the words before it, and
whether it stands alone.  Expectation-maximisation over the votes of the whole
corpus estimates how reliable each labeler is, and a logistic classifier
trained on its answers decides about the loose candidates.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.columns import in_slices, replace_column
from lendlake.sources.tables import read_export

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("form", "check", "gazetteer", "context", "alone")

# Runs of digits with the characters that cards and addresses have between them; both lie inside one run.
DIGITS = re.compile(r"[0-9][0-9 .\-]*")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")

# Forms that people use for the same data but the strict patterns leave out.
AT = re.compile(r"[(\[] ?at ?[)\]]", re.I)
LOOSE_EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?[(\[] ?at ?[)\]] ?[\w-]{1,63}(?: ?(?:\.|[(\[] ?dot ?[)\]]) ?[\w-]{1,63}){1,4}", re.A | re.I)
LOOSE_PHONE = re.compile(r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])", re.A)

# Words that announce each kind of data, and words that announce other numbers.
CONTEXT = {
    "email": {"email", "mail", "contact", "write", "from", "to"},
    "ip": {"ip", "address", "host", "server", "client", "from"},
    "card": {"card", "credit", "debit", "visa", "mastercard", "account", "payment"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "cell", "fax", "contact"},
}
OTHER_NUMBERS = {"version", "isbn", "issn", "order", "invoice", "serial", "page", "section", "build", "release", "doi"}
TOP_LEVEL_DOMAINS = {"com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "eu", "info", "biz"}


@dataclass(frozen=True)
class Candidate:
    kind: str
    start: int
    end: int
    strict: bool
    votes: tuple[int, ...] = ()


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others, as on payment cards."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses found from their @ signs, so words without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the clear cases, in the order of ``KINDS``, then by place."""
    found = [("email", *span) for span in emails(text)]
    runs = [m.span() for m in DIGITS.finditer(text)]
    for start, end in runs:
        for m in IP.finditer(text, start, end) if end - start > 6 else ():
            if all(len(p) <= 3 and int(p or "0") <= 255 for p in (x.lstrip("0") for x in m.group().split("."))):
                found.append(("ip", *m.span()))
    for start, end in runs:
        for m in CARD.finditer(text, start, end) if end - start > 11 else ():
            digits = re.sub("[ -]", "", m.group())
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(re.findall("[0-9]", m.group())) <= 15]
    return found


def loose_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of further candidates."""
    if AT.search(text):
        yield from (("email", *m.span()) for m in LOOSE_EMAIL.finditer(text))
    for run in DIGITS.finditer(text):
        start, end = run.span()
        if end - start > 7:
            yield from (("phone", *m.span()) for m in LOOSE_PHONE.finditer(text, max(0, start - 6), end + 1))
            for m in CARD.finditer(text, start, end):
                if 13 <= len(re.sub("[ -]", "", m.group())) <= 19:
                    yield "card", *m.span()


def votes(text: str, kind: str, start: int, end: int, strict: bool) -> tuple[int, ...]:
    """What each of ``LABELERS`` says about a span: 1 personal data, -1 not, 0 no opinion."""
    span = text[start:end]
    digits = re.sub("[^0-9]", "", span)
    before = [w.lower() for w in re.findall("[A-Za-z]+", text[max(0, start - 40) : start])][-4:]
    check = {
        "email": 0,
        "ip": 1,
        "card": 1 if luhn(digits) else -1,
        "phone": 1 if 9 <= len(digits) <= 15 else -1,
    }[kind]
    known = {
        "email": re.split("[^a-z]+", span.lower())[-1] in TOP_LEVEL_DOMAINS,
        "ip": not span.startswith(("0.", "127.", "255.")),
        "card": digits[:1] in ("3", "4", "5", "6"),
        "phone": digits[:1] != "0",
    }[kind]
    context = 1 if CONTEXT[kind] & set(before) else -1 if OTHER_NUMBERS & set(before) else 0
    edges = text[max(0, start - 1) : start] + text[end : end + 1]
    return (1 if strict else 0, check, 1 if known else -1, context, -1 if re.search(r"[\w/=#-]", edges) else 1)


def candidates(text: str | None) -> list[Candidate]:
    """All candidates of a text with their votes, strict ones first; loose ones do not overlap others."""
    if not text:
        return []
    found: list[Candidate] = []
    taken: set[int] = set()
    for strict, spans in ((True, strict_spans(text)), (False, loose_spans(text))):
        for kind, start, end in spans:
            if strict or taken.isdisjoint(range(start, end)):
                taken.update(range(start, end))
                found.append(Candidate(kind, start, end, strict, votes(text, kind, start, end, strict)))
    return found


def reliabilities(counts: dict[tuple, int], rounds: int = 100) -> dict[tuple, float]:
    """The probability of personal data for every (kind, votes), by expectation-maximisation.

    Each kind has its own share of personal data; each labeler has, for either
    truth, its own probabilities of the three votes.  At the start, spans with
    more than two votes net count as personal data.
    """
    keys = list(counts)
    weight = np.array([counts[k] for k in keys], float)
    kind = np.array([KINDS.index(k[0]) for k in keys])
    vote = np.array([k[1] for k in keys]) + 1
    truth = 1 / (1 + np.exp(-1.5 * ((vote - 1).sum(1) - 2)))
    for _ in range(rounds):
        likely = []
        for p in (1 - truth, truth):
            share = np.array([(weight * p)[kind == k].sum() + 1 for k in range(len(KINDS))])
            log = np.log(share)[kind]
            for j in range(vote.shape[1]):
                table = np.bincount(vote[:, j], weight * p, 3) + 1
                log += np.log(table / table.sum())[vote[:, j]]
            likely.append(log)
        truth = 1 / (1 + np.exp(np.clip(likely[0] - likely[1], -50, 50)))
    return dict(zip(keys, truth.tolist(), strict=True))


def features(kind: str, vote: tuple[int, ...]) -> np.ndarray:
    """One column for each kind and for each vote for and against."""
    return np.array([1.0, *(kind == k for k in KINDS), *(v == 1 for v in vote), *(v == -1 for v in vote)], float)


def span_classifier(counts: dict[tuple, int], steps: int = 300) -> np.ndarray:
    """Weights of the logistic span classifier, trained on the estimated truth of every candidate."""
    truth = reliabilities(counts)
    x = np.array([features(*k) for k in counts])
    y = np.array([truth[k] for k in counts])
    n = np.array(list(counts.values()), float)
    n /= n.sum()
    w = np.zeros(x.shape[1])
    for _ in range(steps):  # Newton's method with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(w)), x.T @ (n * (p - y)) + 1e-4 * w)
        w -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(docs: DataFrame) -> np.ndarray | None:
    """The span classifier for the texts of ``docs``; None if they hold no candidate.

    Every candidate of every text counts.  Only the numbers of each
    combination of kind and votes, a few hundred at most, reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple] = Counter()
        for batch in in_slices(batches):
            for text in batch.column(0).to_pylist():
                seen.update((c.kind, c.votes) for c in candidates(text))
        rows = [{"kind": k, "votes": list(v), "n": n} for (k, v), n in seen.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("kind", pa.string()), ("votes", pa.list_(pa.int32())), ("n", pa.int64())]))

    found = docs.select("text").mapInArrow(count, "kind string, votes array<int>, n long")
    counts = {(r.kind, tuple(r.votes)): r.total for r in found.groupBy("kind", "votes").agg(F.sum("n").alias("total")).collect()}
    return span_classifier(dict(sorted(counts.items()))) if counts else None


def personal_spans(text: str | None, weights: np.ndarray | None) -> list[Candidate]:
    """Strict spans and the loose ones that the classifier accepts, by start, then kind."""
    found = [c for c in candidates(text) if c.strict or (weights is not None and features(c.kind, c.votes) @ weights > 0)]
    return sorted(found, key=lambda c: (c.start, KINDS.index(c.kind), c.end))


def redacted(text: str | None, weights: np.ndarray | None) -> str | None:
    """``text`` with every span of personal data replaced by its kind in angle brackets; overlapping spans become one."""
    kept, at = [], 0
    for c in personal_spans(text, weights):
        if c.start >= at:
            kept += [text[at : c.start], f"<{c.kind}>"]
        at = max(at, c.end)
    return "".join([*kept, text[at:]]) if kept else text


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by ``<email>``, ``<ip>``, ``<card>`` or ``<phone>``.

    All rows and other columns stay as they are; null and empty texts too.
    """
    weights = fit(docs)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            at = batch.schema.get_field_index("text")
            yield replace_column(batch, "text", [redacted(t, weights) for t in batch.column(at).to_pylist()])

    return docs.mapInArrow(redact, docs.schema)


def _listed(spans: list[Candidate]) -> str:
    return ",".join(f"{c.kind}:{c.start}:{c.end}" for c in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (columns ``doc_id``, ``text``): strict spans of each kind counted, and all spans.

    ``strict_spans`` and ``spans`` list ``kind:start:end`` by start, then kind,
    joined with commas; positions count characters, the end is exclusive.  A
    null text counts as empty.
    """
    weights = fit(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [personal_spans(t, weights) for t in batch.column(1).to_pylist()]
            strict = [[c for c in spans if c.strict] for spans in found]
            counts = [pa.array([sum(c.kind == k for c in spans) for spans in strict], pa.int64()) for k in KINDS]
            texts = [pa.array([_listed(s) for s in spans], pa.string()) for spans in (strict, found)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, *texts], ["doc_id", *(f"n_{k}" for k in KINDS), "strict_spans", "spans"])

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, {counts}, strict_spans string, spans string")


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: number of strict spans by kind, their SHA-256 and the list of all spans."""
    found = find_personal_data(read_export(spark, data_dir, "documents"))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("strict_spans", 256).alias("base_sha256"), "spans")
