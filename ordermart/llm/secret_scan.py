"""Find secrets in text: fixed patterns, and a character network for everything else.

Patterns name the sure findings. Every other long token is a
candidate; a small convolutional network reads it with the text around it and
gives the chance that it is a secret. The network is trained on labelled
findings, calibrated on some held back, and its threshold has to find the wanted share
of these.
"""

from __future__ import annotations

import random
import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.session import ship_package
from ordermart.sinks.files import materialize

#: Pattern of each kind of finding, the group that must have a least length, and that length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
LEARNED = "learned"
KINDS = (*PATTERNS, LEARNED)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
WORD = re.compile(r"[A-Za-z]{4,}")
JOINT = re.compile(r"[+/_=-]+")
#: A number, a short part of a path, or letters in the usual case that can be spoken: no rare ones, no long run of consonants.
PLAIN = re.compile(r"[0-9]+|[A-Za-z0-9]{1,3}|(?=[A-Z]?[a-z]+$|[A-Z]+$)(?i:(?!.*([jqxz]|[^aeiouy]{5}))[a-z]+)")
KEY_CHARACTERS = string.ascii_letters + string.digits
SECRET_CHARACTERS = KEY_CHARACTERS + "+/_-"
#: What keys are drawn from in training; the last three are those of codes in base 36, base 32 and base 16.
KEY_ALPHABETS = (SECRET_CHARACTERS, KEY_CHARACTERS, string.ascii_letters, string.ascii_lowercase + string.digits,
                 string.ascii_uppercase + "234567", string.digits + "ABCDEF")

#: Characters read before, in and after a candidate.
BEFORE, INSIDE, AFTER = 20, 40, 6
LENGTH = BEFORE + INSIDE + AFTER
#: Longer candidates are read in pieces that begin so many characters apart; a key of 24 characters is whole in one of them.
STEP = 16
#: Printable ASCII characters have codes from 1, all others share one; those inside the candidate are told apart.
ALPHABET = 97
WIDTH, FILTERS = 4, 24

Span = tuple[int, int, str]  # start, end, kind


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping findings of each pattern, by start and then kind."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        if kind == "assign" and "=" not in text and ":" not in text:
            continue
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def candidate_spans(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Long tokens that overlap no known finding (sorted by start)."""
    found, at, reach = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            at, reach = at + 1, max(reach, known[at][1])
        if reach <= m.start():
            found.append((m.start(), m.end()))
    return found


def is_harmless(token: str) -> bool:
    """Whether a long token is surely no secret: a number, a word, or several of them joined as in a path."""
    return all(PLAIN.fullmatch(part) for part in JOINT.split(token) if part)


def pieces(start: int, end: int) -> list[tuple[int, int]]:
    """Overlapping pieces that the network can read and that cover a candidate; the last ends where it ends."""
    last = max(start, end - INSIDE)
    return [(a, min(a + INSIDE, end)) for a in [*range(start, last, STEP), last]]


def encode(text: str, start: int, end: int, context: bool = True) -> np.ndarray:
    """Codes of a candidate and its surroundings; ``context=False`` leaves these out."""
    codes = np.zeros(LENGTH, dtype=np.int16)

    def put(at: int, part: str, inside: bool) -> None:
        values = np.frombuffer(part.encode("ascii", "replace"), dtype=np.uint8).astype(np.int16) - 31
        codes[at:at + len(part)] = np.where((values < 1) | (values >= ALPHABET), ALPHABET - 1, values) + ALPHABET * inside

    if context:
        before = text[max(0, start - BEFORE):start]
        put(BEFORE - len(before), before, False)
        put(BEFORE + INSIDE, text[end:end + AFTER], False)
    put(BEFORE, text[start:min(end, start + INSIDE)], True)
    return codes


@dataclass
class SecretModel:
    """Weights of the network, its calibration and its threshold on the calibrated chance."""

    kernel: np.ndarray  # width x characters x filters
    bias: np.ndarray
    output: np.ndarray
    calibration: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    def hidden(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter over all places, and where it is."""
        places = codes.shape[1] - WIDTH + 1
        response = sum(self.kernel[k][codes[:, k:k + places]] for k in range(WIDTH)) + self.bias
        return np.maximum(response.max(axis=1), 0), response.argmax(axis=1)

    def logits(self, codes: np.ndarray) -> np.ndarray:
        parts = [self.hidden(codes[i:i + 1024])[0] @ self.output[:-1] + self.output[-1] for i in range(0, len(codes), 1024)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def chances(self, codes: np.ndarray) -> np.ndarray:
        slope, shift = self.calibration
        return 1 / (1 + np.exp(-np.clip(slope * self.logits(codes) + shift, -30, 30)))


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the held-back findings (Newton's method, softened labels)."""
    positives, n = labels.sum(), len(labels)
    target = np.where(labels, (positives + 1) / (positives + 2), 1 / (n - positives + 2))
    x, w = np.stack([logits, np.ones(n)], axis=1), np.array([1.0, 0.0])
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w = w + np.clip(np.linalg.solve(curve, x.T @ (target - p) - 1e-3 * w), -0.5, 0.5)
    return float(w[0]), float(w[1])


def train_model(codes: np.ndarray, labels: np.ndarray, recall: float = 0.98, epochs: int = 12, seed: int = 0) -> SecretModel:
    """Train on four fifths of the labelled findings, then calibrate and set the threshold on the rest.

    At the highest threshold that still finds ``recall`` of the held-back
    secrets, the fewest other tokens are found; half-way down to the next of
    these leaves room for secrets of other forms at no cost. Without examples of both classes nothing is learned and
    no candidate is accepted.
    """
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(codes))
    held, rows = order[:len(order) // 5], order[len(order) // 5:]
    model = SecretModel(draw.normal(0, 0.1, (WIDTH, 2 * ALPHABET, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                        draw.normal(0, 0.1, FILTERS + 1).astype(np.float32), threshold=2.0)
    if any(len(set(labels[part])) < 2 for part in (held, rows)):
        return model
    model.kernel[:, 0] = 0
    weight = np.where(labels, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    parameters = (model.kernel, model.bias, model.output)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(draw.permutation(rows), max(1, len(rows) // 64)):
            x, step = codes[batch], step + 1
            hidden, places = model.hidden(x)
            chance = 1 / (1 + np.exp(-np.clip(hidden @ model.output[:-1] + model.output[-1], -30, 30)))
            error = ((chance - labels[batch]) * weight[batch] / len(batch)).astype(np.float32)
            back = error[:, None] * model.output[:-1] * (hidden > 0)
            kernel = np.zeros_like(model.kernel)
            for k in range(WIDTH):
                np.add.at(kernel[k], (np.take_along_axis(x, places + k, axis=1), np.arange(FILTERS)), back)
            kernel[:, 0] = 0
            for p, g, (m, v) in zip(parameters, (kernel, back.sum(axis=0), np.append(hidden.T @ error, error.sum())), moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    model.calibration = _calibrate(model.logits(codes[held]), labels[held])
    chances = model.chances(codes[held])
    secrets, others = np.sort(chances[labels[held]]), chances[~labels[held]]
    highest = secrets[int((1 - recall) * len(secrets))]
    model.threshold = float((highest + others[others < highest].max(initial=0.0)) / 2)
    return model


def labelled_findings(text: str | None) -> list[tuple[bytes, bool]]:
    """Encoded examples from one text: pattern findings are secrets, harmless tokens are not.

    Other tokens that look random may be keys of another format and are left out.

    So that the network learns the look of a secret and not only one format,
    each secret is also shown with its characters drawn anew from letters of
    both cases, digits and signs, and keys so drawn also stand between words of
    the text, where nothing announces them; a few words of the text joined to each other,
    to a number and to a short id, as in names and in the path of an address, are shown as no secret. Every example comes
    with and without its surroundings.
    """
    text = text or ""
    known = pattern_spans(text)
    examples = [(text, *piece, False) for start, end in candidate_spans(text, known)
                if is_harmless(text[start:end]) for piece in pieces(start, end)]
    for start, end, kind in known:
        if kind == "assign":
            start = PATTERNS["assign"][0].match(text, start, end).start(2)
        drawn = "".join(random.Random(text[start:end]).choices(SECRET_CHARACTERS, k=end - start))
        examples += [(text, start, end, True), (text[:start] + drawn + text[end:], start, end, True)]
        draw, left, right = random.Random(drawn), text[max(0, start - 200):start].split(), text[end:end + 200].split()
        for characters in KEY_ALPHABETS * 3:
            key = "".join(draw.choices(characters, k=draw.randint(16, INSIDE)))
            before = draw.choice(left[:-1] or [""]) + " "
            examples.append((f"{before}{key} {draw.choice(right or [''])}", len(before), len(before) + len(key), True))
    middle = len(text) // 2
    words = [m[0] for m in WORD.finditer(text, middle, middle + 500)
             if not any(a < m.end() and m.start() < b for a, b, _ in known)][:3]
    if words:
        draw = random.Random(len(text))
        short_id = "".join(draw.choices(KEY_CHARACTERS, k=draw.randint(5, 11)))
        others = (f"{'-_/'[len(text) % 3].join(words)}-{len(text)}", f"{words[0][:3]}/{''.join(words).capitalize()}", "_".join(words).upper(),
                  f"{words[0]}/{short_id}-{words[-1]}")
        examples += [(token, 0, len(token), False) for token in (words[0], *others)]
    return [(encode(t, start, end, context).tobytes(), secret) for t, start, end, secret in examples for context in (True, False)]


def train_on_documents(documents: DataFrame, sample_rows: int = 20_000, max_findings: int = 20_000, **parameters) -> SecretModel:
    """Train on the findings of at most ``sample_rows`` documents, at most ``max_findings`` of each class.

    Documents and findings with the smallest hashes are taken, the same in every run.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf("array<struct<codes: binary, secret: boolean>>")
    def findings(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("codes", pa.binary()), ("secret", pa.bool_())]))
        return pa.array([[{"codes": c, "secret": s} for c, s in labelled_findings(t.as_py())] for t in texts], kind)

    sample = (documents.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("sampled"))
              .orderBy(F.xxhash64("sampled"), "sampled").limit(sample_rows).distinct())
    found = (documents.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("sampled"))
             .select(F.explode(findings("text")).alias("f")).select("f.codes", "f.secret"))
    found = materialize(found, "labelled-findings")
    rows = [r for secret in (True, False)
            for r in found.where(F.col("secret") == secret).orderBy(F.xxhash64("codes"), "codes").limit(max_findings).collect()]
    codes = np.array([np.frombuffer(r["codes"], dtype=np.int16) for r in rows], dtype=np.int16).reshape(-1, LENGTH)
    return train_model(codes, np.array([r["secret"] for r in rows], dtype=bool), **parameters)


def scan_texts(texts: list[str], model: SecretModel) -> list[list[tuple[int, int, str, float]]]:
    """All findings of each text with their chance (1 for patterns), by start and kind.

    The network reads the candidates of all texts together; the piece with the
    highest chance decides on a candidate.
    """
    known = [pattern_spans(t) for t in texts]
    parts = [(i, a, b, *piece) for i, t in enumerate(texts) for a, b in candidate_spans(t, known[i]) for piece in pieces(a, b)]
    highest: dict[tuple[int, int, int], float] = {}
    found = [[(a, b, kind, 1.0) for a, b, kind in spans] for spans in known]
    for at in range(0, len(parts), 4096):
        batch = parts[at:at + 4096]
        for (i, a, b, *_), chance in zip(batch, model.chances(np.stack([encode(texts[i], *piece) for i, _, _, *piece in batch]))):
            highest[i, a, b] = max(highest.get((i, a, b), 0.0), float(chance))
    for (i, a, b), chance in highest.items():
        if chance >= model.threshold:
            found[i].append((a, b, LEARNED, chance))
    return [sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))) for spans in found]


def secrets_column(text: Column, model: SecretModel) -> Column:
    """Array of ``start``, ``end`` (code points, end exclusive), ``kind`` and ``chance``; null text has none."""
    @F.arrow_udf("array<struct<start: long, end: long, kind: string, chance: double>>")
    def secrets(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("chance", pa.float64())]))
        found = scan_texts([t.as_py() or "" for t in texts], model)
        return pa.array([[dict(zip(("start", "end", "kind", "chance"), s)) for s in spans] for spans in found], kind)

    return secrets(text)


def find_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """``doc_id`` and ``secrets`` (see ``secrets_column``) of every document."""
    ship_package(documents.sparkSession)
    return documents.select("doc_id", secrets_column(F.col("text"), model).alias("secrets"))


def redact(text: str, spans: list[tuple[int, int, str, float]], mark: str) -> str:
    """The text with every stretch covered by findings replaced by ``mark``."""
    parts, at = [], 0
    for start, end, *_ in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(documents: DataFrame, model: SecretModel, mark: str = "[secret]") -> DataFrame:
    """All documents and columns, with the secrets in ``text`` replaced; null stays null."""
    ship_package(documents.sparkSession)

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        found = scan_texts([t or "" for t in values], model)
        return pa.array([t if t is None else redact(t, spans, mark) for t, spans in zip(values, found)], pa.string())

    return documents.withColumn("text", redacted("text"))
