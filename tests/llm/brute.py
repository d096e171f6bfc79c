"""Brute-force reference implementations that share no code with the operators under test."""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise

import xxhash

from tests.llm.samples import Doc


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def signed_hash(text: str) -> int:
    return int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True)


def key(doc) -> tuple[int, int, str]:
    """Return the key used to identify and sort a document."""
    return (
        2**63 - 1 if doc.doc_id is None else doc.doc_id,
        signed_hash(doc.text or ""),
        doc.text or "",
    )


def runs(flags: list[bool]) -> list[tuple[int, int]]:
    spans, start = [], 0
    for flag, run in groupby(flags):
        end = start + len(list(run))
        if flag:
            spans.append((start, end))
        start = end
    return spans


def compute_text_stats(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        i + offset
        for i, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def quality(docs: list[Doc]) -> dict[Doc, tuple[bool, bool, str]]:
    """Return the expected ``(base_failed, kept, clean_text)`` for each document."""

    def normalize(line: str) -> str:
        return re.sub("[0-9]+", "0", " ".join(words(line.lower())))

    texts_by_line = defaultdict(set)
    texts_by_source = defaultdict(set)
    for doc in docs:
        for line in filter(words, (doc.text or "").split("\n")):
            texts_by_line[doc.source, normalize(line)].add(doc.text)
            texts_by_source[doc.source].add(doc.text)
    results = {}
    for doc in docs:
        threshold = max(5, min(100, 0.01 * len(texts_by_source[doc.source])))
        lines = (doc.text or "").split("\n")
        clean_text = "\n".join(
            line
            for line in lines
            if len(texts_by_line[doc.source, normalize(line)]) <= threshold
        )
        n_words, *_, n_repeat_words = compute_text_stats(doc.text)
        base_failed = n_words < 20 or 100 * n_repeat_words > 30 * n_words
        results[doc] = (
            base_failed,
            not base_failed and len(words(clean_text)) >= max(20, n_words / 2),
            clean_text,
        )
    return results


def remove_repeated_bytes(
    docs: list[Doc], length: int
) -> dict[tuple, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_key in sorted(set(map(key, docs))):
        data = doc_key[-1].encode()
        removal_mask = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                removal_mask[i : i + length] = [True] * length
            seen.add(data[i : i + length])
        results[doc_key] = (
            runs(removal_mask),
            bytes(
                byte
                for byte, is_removed in zip(data, removal_mask, strict=True)
                if not is_removed
            ),
        )
    return results


def remove_repeated_lines(
    docs: list[Doc], min_chars: int, window_words: int | None = None
) -> dict[tuple, tuple[list, str]]:
    seen, results = set(), {}
    for doc_key in sorted(set(map(key, docs))):
        labels = ""
        for line in re.findall(r"[^\n]*\n|[^\n]+", doc_key[-1]):
            normalized_line = " ".join(
                unicodedata.normalize("NFKC", line).casefold().split()
            )
            labels += (
                " " if not normalized_line else "R" if normalized_line in seen else "|"
            ) * len(line)
            seen.add(normalized_line)
        labels = [
            " " if label == "|" and char.isspace() else label
            for label, char in zip(labels, doc_key[-1], strict=True)
        ]
        word_matches = list(re.finditer(r"\S+", doc_key[-1]))
        normalized_words = tuple(
            " ".join(unicodedata.normalize("NFKC", match[0]).casefold().split())
            for match in word_matches
        )
        for i in range(len(word_matches) - window_words + 1 if window_words else 0):
            if normalized_words[i : i + window_words] in seen:
                start = word_matches[i].start()
                end = word_matches[i + window_words - 1].end()
                labels[start:end] = "R" * (end - start)
            seen.add(normalized_words[i : i + window_words])
        parts = "".join(labels).split("|")
        passages = (
            part if part.count("R") >= min_chars or len(parts) == 1 else part.lower()
            for part in parts
        )
        removal_mask = [label == "R" for label in "|".join(passages)]
        clean_text = "".join(
            char
            for char, is_removed in zip(doc_key[-1], removal_mask, strict=True)
            if not is_removed
        )
        results[doc_key] = (runs(removal_mask), clean_text)
    return results


def split_into_chunks(text: str) -> list[list[str]]:
    lines = text.split("\n")
    hashes = [0, *(signed_hash(line) % 2**64 for line in lines)]
    rolling_hashes = [
        curr ^ (prev << 1 | prev >> 63) % 2**64
        for prev, curr in zip(hashes, hashes[1:], strict=False)
    ]
    is_candidate = [
        int.from_bytes(value.to_bytes(8), signed=True) % 3 == 0
        for value in rolling_hashes
    ]
    boundaries = [
        end
        for end in range(2, len(lines) - 1)
        if is_candidate[end - 1] and not is_candidate[end - 2]
    ]
    return [
        lines[start:end]
        for start, end in zip([0, *boundaries], [*boundaries, len(lines)], strict=True)
    ]


def without_repeated_chunks(docs: list[Doc]) -> dict[tuple, str]:
    seen, results = set(), {}
    for doc_key in sorted(set(map(key, docs))):
        lines, removed_indices = doc_key[-1].split("\n"), set()
        chunk_spans = pairwise(
            accumulate(map(len, split_into_chunks(doc_key[-1])), initial=0)
        )
        pair_spans = [
            (first, last + 1)
            for first, last in pairwise(
                i for i, line in enumerate(lines) if words(line)
            )
        ]
        for start, end in sorted({*chunk_spans, *pair_spans}):
            block = tuple(lines[start:end])
            if block in seen and len(list(filter(words, block))) >= 2:
                removed_indices.update(range(start, end))
            seen.add(block)
        results[doc_key] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
    return results


def fingerprint(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [f"{signed_hash(shingle) % 2**64:064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def cluster_by_hamming_distance(values: set[int], radius: int) -> list[set[int]]:
    """Return the connected components formed by linking values within Hamming distance ``radius``."""
    unvisited, components = set(values), []
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {
                value
                for value in unvisited
                if ((value ^ member) % 2**64).bit_count() <= radius
            }
            unvisited -= neighbors
            component += neighbors
        components.append(set(component))
    return components


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 12
    ]
    findings += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    findings += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(findings, key=lambda finding: finding[1])


def compute_mix_targets(
    sizes: dict[str | None, int], weights: dict, budget: float, max_epochs: int
) -> dict[str | None, float]:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = budget - sum(capped_targets.values())
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if allocations[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped_targets | allocations
        capped_targets |= newly_capped
