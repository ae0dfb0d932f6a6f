"""Brute-force reference implementations used to verify the corpus operators."""

from __future__ import annotations

import hashlib
import itertools
import re
import zlib
from collections import Counter
from collections.abc import Iterable

import numpy as np


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def tokens_of(text: str | None) -> list:
    return [word.encode().lower() for word in words_of(text)] + ["end"]


def count_shingles(text: str | None) -> Counter:
    words = words_of((text or "").lower())
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def jaccard_similarity(left: Counter, right: Counter) -> float:
    return (left & right).total() / max(1, (left | right).total())


def cluster_near_duplicates(rows) -> dict[int, int]:
    shingles = {doc_id: count_shingles(text) for doc_id, text in rows}
    pairs = itertools.combinations(shingles, 2)
    edges = [
        (a, b) for a, b in pairs if jaccard_similarity(shingles[a], shingles[b]) >= 0.8
    ]
    return smallest_reachable(shingles, edges)


def remove_duplicate_spans(rows, window_size: int) -> dict[int, tuple]:
    """Map each document id to its original byte length, removed spans and remaining bytes."""
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    window_hashes = {
        doc_id: [
            hash(raw[i : i + window_size]) for i in range(len(raw) - window_size + 1)
        ]
        for doc_id, raw in texts.items()
    }
    counts = Counter(h for hashes in window_hashes.values() for h in hashes)
    result = {}
    for doc_id, raw in texts.items():
        duplicate_mask = np.zeros(len(raw), bool)
        for i, window_hash in enumerate(window_hashes[doc_id]):
            if counts[window_hash] > 1:
                duplicate_mask[i : i + window_size] = True
        spans = [
            match.span() for match in re.finditer(b"\x01+", duplicate_mask.tobytes())
        ]
        result[doc_id] = (
            len(raw),
            spans,
            np.frombuffer(raw, np.uint8)[~duplicate_mask].tobytes(),
        )
    return result


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _hash_leaf(row, text: str | None) -> str:
    fields = row.doc_id, row.source, row.lang, row.n_chars, text
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def _build_merkle_tree(digests: list[str], arity: int) -> tuple[str, list[list]]:
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    proofs = [[] for _ in digests]
    nodes = [(digest, [proof]) for digest, proof in zip(digests, proofs)]
    while len(nodes) > 1:
        groups, nodes = [nodes[i : i + arity] for i in range(0, len(nodes), arity)], []
        for group in groups:
            children = [digest for digest, _ in group]
            for index, (_, leaf_proofs) in enumerate(group):
                for proof in leaf_proofs:
                    proof.append((children[:index], children[index + 1 :]))
            nodes.append(
                (
                    sha256_hex(*children),
                    [proof for _, leaf_proofs in group for proof in leaf_proofs],
                )
            )
    return nodes[0][0], proofs


def merkle_proofs(rows, arity: int = 8) -> list[tuple]:
    """Return each row with its leaf hash, shard root, root hash and Merkle proof."""
    leaves = [(row, _hash_leaf(row, row.text)) for row in rows]
    leaves.sort(
        key=lambda entry: (entry[0].doc_id is not None, entry[0].doc_id or 0, entry[1])
    )
    languages = sorted(
        {row.lang for row in rows}, key=lambda lang: (lang is not None, lang)
    )
    shards = [
        [entry for entry in leaves if entry[0].lang == lang] for lang in languages
    ]
    trees = [_build_merkle_tree([leaf for _, leaf in shard], arity) for shard in shards]
    root, shard_proofs = _build_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (row, leaf, subroot, root, proof + shard_proof)
        for shard, (subroot, proofs), shard_proof in zip(shards, trees, shard_proofs)
        for (row, leaf), proof in zip(shard, proofs)
    ]


def tampering_report(rows) -> list[tuple]:
    """Return each row's digests and proof result after lowercasing about a third of the texts."""
    report = []
    for row, leaf, subroot, root, proof in merkle_proofs(rows):
        text = row.text
        if (
            text
            and row.doc_id is not None
            and zlib.crc32(str(row.doc_id).encode()) % 3 == 0
        ):
            text = text.encode().lower().decode()
        computed_hash = _hash_leaf(row, text)
        for left, right in proof:
            computed_hash = sha256_hex(*left, computed_hash, *right)
        proof_hash = sha256_hex(
            *(digest for left, right in proof for digest in left + right)
        )
        report.append(
            (
                row.doc_id,
                leaf,
                subroot,
                root,
                proof_hash,
                computed_hash,
                computed_hash == root,
            )
        )
    return report


def find_pii_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    """Return the type, start and end of each email, IP address, card number and phone number."""

    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        digits = extract_digits(value)[::-1]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
