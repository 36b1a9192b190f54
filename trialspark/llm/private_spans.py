"""Find personal data: e-mail and IP addresses, payment card and phone numbers.

Patterns find the usual notations. A character-level network finds others, such as
``name [at] host [dot] org`` or a card number with dots: an LSTM reads each text
forwards and one backwards, and a linear-chain CRF picks the best sequence of tags.
Both are trained here, in numpy, from labelled spans.

Texts are read whole, in windows that overlap. Each character takes its tag from
the window in which it lies deeper, and spans are formed from the tags of the whole
text, so they may cross windows. A span of the network counts if it holds what its
kind needs (four numbers up to 255, a valid check digit and so on) and doesn't
touch one that a pattern found.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.llm.common import stream_rows

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, kind, end

#: Units of each LSTM, tags (0: none, then KINDS) and classes of characters.
UNITS, TAGS, CLASSES = 8, 1 + len(KINDS), 128
#: Characters in a window and in the overlap of two, and windows read at a time.
WINDOW, OVERLAP, TOGETHER = 512, 128, 2048
#: Excerpts of the corpus to learn from at most, and their length.
EXCERPTS, EXCERPT = 600, 400
#: Length of a training window, windows per step, steps and rate of learning.
TRAIN_WINDOW, BATCH, STEPS, RATE = 112, 96, 500, 0.02

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile("[^0-9]+")


def is_ip(numbers: list[str]) -> bool:
    return len(numbers) == 4 and all(len(n.lstrip("0")) <= 3 and int(n[-3:]) <= 255 for n in numbers)


def is_card(digits: str) -> bool:
    """14 to 19 digits whose last one is the check digit by Luhn's rule."""
    if not 14 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans in the usual notations, sorted; those of one kind don't overlap.

    Each pattern needs time in proportion to the text, whatever it holds.
    """
    found: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        part = text[done:at]
        start = done + len(part.rstrip(LOCAL))
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            found.append((start, 0, host.end()))
        done = host.end() if host else at + 1
        at = text.find("@", done)
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if is_ip(m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if m.end() - m.start() > 13 and is_card(NOT_DIGITS.sub("", m[0]))]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


# --- The network -----------------------------------------------------------

#: Class of each character: letters without case, one class for all digits, one for all beyond ASCII.
CLASS_OF = np.array([ord("0") if chr(c).isdigit() else ord(chr(c).lower()) for c in range(CLASSES - 1)] + [CLASSES - 1], np.uint8)


def classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return CLASS_OF[np.minimum(codes, CLASSES - 1)]


@dataclass
class Tagger:
    """Weights. ``read_*`` holds what a character adds to the four gates: forget, input, output, new."""

    read_forward: np.ndarray  # CLASSES x 4 UNITS
    read_backward: np.ndarray
    keep_forward: np.ndarray  # 4 UNITS x UNITS
    keep_backward: np.ndarray
    tag_forward: np.ndarray  # TAGS x UNITS
    tag_backward: np.ndarray
    tag_offset: np.ndarray  # TAGS x 1
    follow: np.ndarray  # TAGS x TAGS, from one tag to the next

    def parts(self) -> list[np.ndarray]:
        return list(vars(self).values())


def new_tagger(seed: int = 5) -> Tagger:
    rng = np.random.default_rng(seed)
    f = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
    reads = [f(0.3, CLASSES, 4 * UNITS) for _ in range(2)]
    for r in reads:
        r[:, :UNITS] += 1  # remember at first
    return Tagger(*reads, f(0.2, 4 * UNITS, UNITS), f(0.2, 4 * UNITS, UNITS), f(0.3, TAGS, UNITS), f(0.3, TAGS, UNITS), f(0, TAGS, 1), f(0, TAGS, TAGS))


def lstm(read: np.ndarray, keep: np.ndarray, chars: np.ndarray, traces: list | None = None) -> Iterator[np.ndarray]:
    """Output (UNITS x windows) after each row of ``chars`` (places x windows); ``traces`` collects what learning needs."""
    windows, u = chars.shape[1], UNITS
    out, cell, new = (np.zeros((u, windows), np.float32) for _ in range(3))
    added, gates = np.empty((windows, 4 * u), np.float32), np.empty((4 * u, windows), np.float32)
    for row in chars:
        before = (out.copy(), cell.copy()) if traces is not None else None
        np.take(read, row, axis=0, out=added, mode="clip")
        np.dot(keep, out, out=gates)
        gates += added.T
        np.tanh(gates, out=gates)
        gates[: 3 * u] *= 0.5
        gates[: 3 * u] += 0.5
        cell *= gates[:u]
        np.multiply(gates[u : 2 * u], gates[3 * u :], out=new)
        cell += new
        np.tanh(cell, out=out)
        if traces is not None:
            traces.append((*before, gates.copy(), out.copy()))
        out *= gates[2 * u : 3 * u]
        yield out


def tag_scores(net: Tagger, chars: np.ndarray, traces: tuple[list, list] | None = None) -> np.ndarray:
    """Score of each tag at each place: places x TAGS x windows."""
    scores = np.empty((len(chars), TAGS, chars.shape[1]), np.float32)
    for place, out in enumerate(lstm(net.read_forward, net.keep_forward, chars, traces and traces[0])):
        np.dot(net.tag_forward, out, out=scores[place])
    scores += net.tag_offset
    for place, out in enumerate(lstm(net.read_backward, net.keep_backward, chars[::-1], traces and traces[1])):
        scores[-1 - place] += net.tag_backward @ out
    return scores


def best_tags(net: Tagger, scores: np.ndarray) -> np.ndarray:
    """Tags (places x windows) of the best sequence in each window."""
    places, _, windows = scores.shape
    best = scores  # becomes the best score of a sequence that ends here with each tag
    none = scores[0, 0].copy()
    for place in range(1, places):
        none += net.follow[0, 0]
        none += scores[place, 0]
        best[place] += (best[place - 1][:, None] + net.follow[:, :, None]).max(axis=0)
    tags = np.zeros((places, windows), np.uint8)
    # Most windows hold nothing: there, no sequence is better than the one without tags.
    some = np.flatnonzero(best[-1].max(axis=0) > none + 1e-3)
    own, tag = best[:, :, some], best[-1][:, some].argmax(axis=0)
    for place in range(places - 1, -1, -1):
        tags[place, some] = tag
        if place:
            tag = (own[place - 1] + net.follow[:, tag]).argmax(axis=0)
    return tags


def tag_text(net: Tagger, texts: list[str]) -> list[np.ndarray]:
    """The tag of every character of ``texts``."""
    read = [classes(t) for t in texts]
    tags = [np.zeros(len(r), np.uint8) for r in read]
    waiting: dict[int, list[tuple[int, int, int, int]]] = {}  # by length: text, start of the window, span it decides
    for i, own in enumerate(read):
        size = min(WINDOW, -(-len(own) // OVERLAP) * OVERLAP)  # short texts: a few lengths, filled with spaces
        starts = [*range(0, len(own) - size, WINDOW - OVERLAP), max(0, len(own) - size)] if len(own) else []
        ends = [(a + b + size) // 2 for a, b in zip(starts, starts[1:])] + [len(own)]
        for start, low, high in zip(starts, [0, *ends], ends):
            waiting.setdefault(size, []).append((i, start, low, high))
            if len(waiting[size]) == TOGETHER:
                _tag_windows(net, read, tags, size, waiting.pop(size))
    for size, windows in waiting.items():
        _tag_windows(net, read, tags, size, windows)
    return tags


def _tag_windows(net: Tagger, read: list[np.ndarray], tags: list[np.ndarray], size: int, windows: list[tuple[int, int, int, int]]) -> None:
    chars = np.full((len(windows), size), ord(" "), np.uint8)
    for row, (i, start, _, _) in zip(chars, windows, strict=True):
        own = read[i][start : start + size]
        row[: len(own)] = own
    found = best_tags(net, tag_scores(net, np.ascontiguousarray(chars.T)))
    for k in np.flatnonzero(found.any(axis=0)):
        i, start, low, high = windows[k]
        tags[i][low:high] = found[low - start : high - start, k]


# --- Learning --------------------------------------------------------------


def _lstm_gradients(keep: np.ndarray, chars: np.ndarray, traces: list, down: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``read`` and ``keep`` from those of the outputs (places x UNITS x windows)."""
    u, d_keep, d_gates = UNITS, np.zeros_like(keep), np.empty((len(chars), 4 * UNITS, chars.shape[1]), np.float32)
    later, d_cell = 0, 0
    for place in range(len(chars) - 1, -1, -1):
        before, cell_before, gates, squashed = traces[place]
        d_out = down[place] + later
        d_cell = d_cell + d_out * gates[2 * u : 3 * u] * (1 - squashed**2)
        d = d_gates[place]
        d[:u], d[u : 2 * u], d[2 * u : 3 * u], d[3 * u :] = d_cell * cell_before, d_cell * gates[3 * u :], d_out * squashed, d_cell * gates[u : 2 * u]
        d[: 3 * u] *= 2 * gates[: 3 * u] * (1 - gates[: 3 * u])
        d[3 * u :] *= 1 - gates[3 * u :] ** 2
        d_keep += d @ before.T
        later = keep.T @ d
        d_cell = d_cell * gates[:u]
    flat = d_gates.transpose(1, 0, 2).reshape(4 * u, -1)
    return np.array([np.bincount(chars.ravel(), g, CLASSES) for g in flat], np.float32).T, d_keep


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def gradients(net: Tagger, chars: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean negative log-likelihood of ``tags`` (places x windows) per window, and its gradients."""
    traces: tuple[list, list] = ([], [])
    scores = tag_scores(net, chars, traces)
    places, _, windows = scores.shape
    ahead, behind = scores.copy(), np.zeros_like(scores)
    for p in range(1, places):
        ahead[p] += _log_sum(ahead[p - 1][:, None] + net.follow[:, :, None], 0)
        q = places - 1 - p
        behind[q] = _log_sum(net.follow[:, :, None] + (scores[q + 1] + behind[q + 1])[None], 1)
    total = _log_sum(ahead[-1], 0)
    d_scores = np.exp(ahead + behind - total)
    pairs = np.exp(ahead[:-1, :, None] + net.follow[:, :, None] + (scores[1:] + behind[1:])[:, None] - total)
    d_follow = pairs.sum(axis=(0, 3))
    np.add.at(d_follow, (tags[:-1].ravel(), tags[1:].ravel()), -1)
    place, window = np.indices(tags.shape)
    likely = scores[place, tags, window].sum() + net.follow[tags[:-1], tags[1:]].sum()
    d_scores[place, tags, window] -= 1
    d_scores /= windows
    outs = [np.array([t[3] * t[2][2 * UNITS : 3 * UNITS] for t in own]) for own in traces]
    d_back = d_scores[::-1]
    d_forward = _lstm_gradients(net.keep_forward, chars, traces[0], net.tag_forward.T @ d_scores)
    d_backward = _lstm_gradients(net.keep_backward, chars[::-1], traces[1], net.tag_backward.T @ d_back)
    d_tags = [np.einsum("ptw,puw->tu", d, o, optimize=True) for d, o in ((d_scores, outs[0]), (d_back, outs[1]))]
    found = [d_forward[0], d_backward[0], d_forward[1], d_backward[1], *d_tags, d_scores.sum(axis=(0, 2))[:, None], d_follow / windows]
    return float((total.sum() - likely) / windows), found


def learn(examples: list[tuple[str, list[Span]]], seed: int = 5, steps: int = STEPS) -> Tagger:
    """Fit on texts with their spans (start, kind, end), by Adam steps over random windows."""
    net, rng = new_tagger(seed), np.random.default_rng(seed)
    read, tags = [], []
    for text, spans in examples:
        own = np.zeros(max(len(text), TRAIN_WINDOW), np.int64)
        for start, kind, end in spans:
            own[start:end] = kind + 1
        tags.append(own)
        read.append(np.concatenate([classes(text), np.full(len(own) - len(text), ord(" "), np.uint8)]))
    if not examples:
        return net
    first, second = [np.zeros_like(p) for p in net.parts()], [np.zeros_like(p) for p in net.parts()]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(read), BATCH)
        starts = [int(rng.integers(0, len(read[i]) - TRAIN_WINDOW + 1)) for i in chosen]
        chars, own = (np.array([x[i][s : s + TRAIN_WINDOW] for i, s in zip(chosen, starts)]).T for x in (read, tags))
        _, found = gradients(net, np.ascontiguousarray(chars), own)
        size = np.sqrt(sum(float((g**2).sum()) for g in found))
        rate = RATE * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for p, g, m, v in zip(net.parts(), found, first, second, strict=True):
            g = g * min(1, 5 / (size + 1e-9))
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= (rate * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    return net


def notations(rng: np.random.Generator) -> tuple[str, int | None]:
    """A made-up value in one of many notations and its kind, or a number or word that is no personal data."""
    pick = lambda *options: options[int(rng.integers(0, len(options)))]
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda: "".join(chr(97 + c) for c in rng.integers(0, 26, int(rng.integers(2, 11))))
    kind = int(rng.integers(0, 6))
    if kind == 0:
        at, dot = pick(("@", "."), ("@", "."), (" [at] ", " [dot] "), ("[at]", "[dot]"), (" (at) ", " (dot) "), ("(at)", "."), (" at ", " dot "), (" @ ", "."))
        name = pick(word(), f"{word()}.{digits(2)}", f"{word()}_{word()}", f"{word()}{digits(3)}")
        return name + at + dot.join([word() + pick("", digits(1)), *([word()] if rng.random() < 0.5 else []), pick("com", "org", "net", "de", "io")]), kind
    if kind == 1:
        return pick(".", ".", "[.]", " . ", "(.)").join(str(n) for n in rng.integers(0, 256, 4)), kind
    if kind == 2:
        sep = pick("", "", " ", "-", ".", "/", "_", "  ", " - ")
        return sep.join(digits(4) for _ in range(4)), kind
    if kind == 3:
        sep = pick("-", " ", ".", "/")
        lead = pick("+1 ", "+49 ", "1-", "", "001 ", "+44")
        return lead + pick(f"({digits(3)}) {digits(3)}{sep}{digits(4)}", f"{digits(3)}{sep}{digits(3)}{sep}{digits(4)}"), kind
    code = "".join("0123456789abcdef"[i] for i in rng.integers(0, 16, int(rng.integers(12, 48))))
    return pick(
        f'token = "{code}"', code, f"{digits(4)}-{digits(2)}-{digits(2)}", f"{digits(2)}:{digits(2)}", f"v{digits(1)}.{digits(1)}.{digits(2)}", digits(int(rng.integers(1, 9))),
        f"{digits(1)},{digits(3)}.{digits(2)}", f"@{word()}", f"https://{word()}.com/{word()}", f"{digits(2)}.{digits(2)}.{digits(4)}", f"{word()} at {word()}. {word()}",
    ), None


def labelled_examples(excerpts: list[str], seed: int = 5, rounds: int = 4) -> list[tuple[str, list[Span]]]:
    """Excerpts with made-up values written into them at known places, next to what the patterns find there."""
    rng, out = np.random.default_rng(seed), []
    for text in (excerpts or [""]) * (rounds if excerpts else EXCERPTS):
        parts, spans, at = [], [], 0
        for _ in range(3):
            start = at + int(rng.integers(0, 70))
            before, (value, kind) = text[at:start], notations(rng)
            if spans or before:
                before += (" ", " ", "\n", ": ", ", ", '"')[int(rng.integers(0, 6))]
            parts += [before, value, (" ", " ", ". ", "\n", "%%% ", ", ")[int(rng.integers(0, 6))]]
            size = sum(map(len, parts[:-1]))
            if kind is not None:
                spans.append((size - len(value), kind, size))
            at = start
        parts.append(text[at:])
        whole = "".join(parts)
        known = [s for s in pattern_spans(whole) if all(s[2] <= a or b <= s[0] for a, _, b in spans)]
        out.append((whole, spans + known))
    return out


def learn_from(docs: DataFrame, seed: int = 5) -> Tagger:
    """Learn in the wording of ``docs``: from an excerpt of at most EXCERPTS documents, chosen by a hash of the text."""
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - EXCERPT, F.lit(1))).cast("int") + 1
    chosen = docs.where("text != ''").select(F.xxhash64("text", F.lit(seed)).alias("rank"), F.substring("text", start, F.lit(EXCERPT)).alias("excerpt"))
    rows = chosen.orderBy("rank", "excerpt").limit(EXCERPTS).collect()
    return learn(labelled_examples([r["excerpt"] for r in rows], seed), seed)


# --- Spans of whole texts --------------------------------------------------

SPELLED_AT = re.compile(r"\s*[\[({]\s*at\s*[\])}]\s*|\s+at\s+|\s*@\s*", re.IGNORECASE)
SPELLED_DOT = re.compile(r"\s*[\[({]\s*(?:dot|\.)\s*[\])}]\s*|\s+dot\s+", re.IGNORECASE)
USUAL_EMAIL = re.compile(rf"[{re.escape(LOCAL)}]+@{HOST.pattern}")


def holds(kind: int, value: str) -> bool:
    """Whether ``value`` has what its kind needs, in any notation."""
    if kind == 0:
        return bool(USUAL_EMAIL.fullmatch(SPELLED_DOT.sub(".", SPELLED_AT.sub("@", value))))
    numbers = NOT_DIGITS.sub(" ", value).split()
    if kind == 1:
        return is_ip(numbers) and not any(c.isalpha() for c in value)
    digits = "".join(numbers)
    letters = any(c.isalpha() for c in value)
    return not letters and (is_card(digits) if kind == 2 else 10 <= len(digits) <= 15 and len(numbers) > 1)


def network_spans(text: str, tags: np.ndarray, known: Iterable[Span]) -> list[Span]:
    """Spans that the tags of a text add to the ``known`` ones."""
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    taken, found = sorted((a, b) for a, _, b in known), []
    for start, end in zip(edges.tolist(), edges[1:].tolist()):
        kind = int(tags[start]) - 1
        if kind < 0:
            continue
        # A span doesn't begin or end inside a word or number, nor with white space or a separator.
        while start and text[start].isalnum() and text[start - 1].isalnum():
            start -= 1
        while end < len(text) and text[end - 1].isalnum() and text[end].isalnum():
            end += 1
        while end > start and not text[end - 1].isalnum():
            end -= 1
        while end > start and not (text[start].isalnum() or text[start] in "+("):
            start += 1
        if end > start and not any(a < end and start < b for a, b in taken) and holds(kind, text[start:end]):
            found.append((start, kind, end))
            taken.append((start, end))
    return found


def private_spans(docs: DataFrame, net: Tagger) -> DataFrame:
    """(doc_id, usual, added) for each row of ``docs`` (doc_id, text): where personal data stand.

    Both are lists of (kind, start, end) in characters, ``end`` exclusive: what the
    patterns find, and what the network adds. Null and empty texts have none.
    Repeated rows and null ids each give a row; other columns are ignored.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for group in _groups(rows):
            texts = [text or "" for _, text in group]
            for (doc_id, _), text, tags in zip(group, texts, tag_text(net, texts), strict=True):
                usual = pattern_spans(text)
                added = network_spans(text, tags, usual) if tags.any() else []
                yield doc_id, *([(KINDS[k], a, b) for a, k, b in sorted(s)] for s in (usual, added))

    spans = "array<struct<kind:string,start:int,end:int>>"
    return stream_rows(docs.select(F.col("doc_id").cast("long"), "text"), run, f"doc_id long, usual {spans}, added {spans}")


def _groups(rows: Iterator[tuple], most: int = 1 << 20) -> Iterator[list[tuple]]:
    """Rows in lists that hold about ``most`` characters."""
    group, held = [], 0
    for row in rows:
        group.append(row)
        held += len(row[1] or "")
        if held >= most or len(group) >= 5000:
            yield group
            group, held = [], 0
    if group:
        yield group


def masked(text: str, spans: Iterable[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping ones count as one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
