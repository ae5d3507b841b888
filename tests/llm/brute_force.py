"""Brute-force reference implementations of the text operators."""

import base64
import hashlib
import os
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby
from pathlib import Path

import tiktoken

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def find_similar_pairs(texts: dict, threshold: float = 0.8) -> dict:
    """Return the word 5-gram Jaccard similarity of each pair of IDs that meets the threshold."""
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = (text or "").lower().split()
        shingles[doc_id] = (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    intersection_sizes = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    similarity = {
        (a, b): n / (len(shingles[a]) + len(shingles[b]) - n)
        for (a, b), n in intersection_sizes.items()
    }
    return {pair: value for pair, value in similarity.items() if value >= threshold}


def compute_similarity_classes(texts: dict) -> list[tuple]:
    edges = find_similar_pairs(texts)
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    while unmerged_edges := [
        (a, b) for a, b in edges if cluster_ids[a] != cluster_ids[b]
    ]:
        for a, b in unmerged_edges:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    return [(doc_id, cluster_ids[doc_id], degrees[doc_id]) for doc_id in texts]


def compute_quality_metrics(text: str | None) -> tuple:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    is_low_quality = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        is_low_quality,
    )


def scan_licence_phrases(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrase_labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    ngrams = (
        (i, " ".join(words[i : i + length]))
        for i in range(len(words))
        for length in (2, 3)
    )
    matches = {i: phrase_labels[ngram] for i, ngram in ngrams if ngram in phrase_labels}
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def _summarise_spans(text: str | None, detectors: dict) -> tuple:
    """Return the match count for each detector, followed by a SHA-256 digest of all spans."""
    matches = {
        kind: [m for m in re.finditer(pattern, text or "") if is_valid(m)]
        for kind, (pattern, is_valid) in detectors.items()
    }
    spans = sorted(
        (m.start(), rank, kind, m.end())
        for rank, kind in enumerate(matches)
        for m in matches[kind]
    )
    return *map(len, matches.values()), sha256(
        ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    )


def scan_personal_data(text: str | None) -> tuple:
    def extract_digits(match):
        return [int(character) for character in match[0] if character.isdigit()]

    def is_valid_card(match):
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(match)))
        )
        return 12 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m[0].split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return _summarise_spans(text, detectors)


def scan_secrets(text: str | None) -> tuple:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = {
        "assign": (assignment_pattern, lambda m: len(m[2]) >= 8),
        "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 32),
    }
    return _summarise_spans(text, detectors)


def make_bpe_encoder(ranks: dict | None = None) -> tiktoken.Encoding:
    if ranks is None:
        lines = (
            Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def remove_duplicate_substrings(rows: list[tuple], length: int) -> list[tuple]:
    """Return (doc_id, n_bytes, removed spans, remaining bytes) for each (doc_id, text) row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[i : i + length]
        for _, data in encoded
        for i in range(len(data) - length + 1)
    )
    results = []
    for doc_id, data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        spans = [
            list(span)
            for is_duplicate, span in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [{"start_byte": span[0], "end_byte": span[-1] + 1} for span in spans],
                remaining_bytes,
            )
        )
    return results
