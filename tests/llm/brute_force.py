"""Brute-force reference implementations of the corpus operators, on lists of (doc_id, text)."""

import re
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, combinations, groupby
from string import ascii_lowercase, ascii_uppercase

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def shingle_set(text, shingle_size=5) -> set:
    words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def links(rows, shingle_size=5, threshold_pct=80) -> dict:
    """Return the Jaccard similarity of each row pair that meets the threshold, keyed by row indexes."""
    shingle_sets = [shingle_set(text, shingle_size) for _, text in rows]
    similarities = {}
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_common = len(left & right)
        if n_common and 100 * n_common >= threshold_pct * (
            n_union := len(left) + len(right) - n_common
        ):
            similarities[i, j] = n_common / n_union
    return similarities


def components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def find_near_duplicates(rows, shingle_size=5, threshold_pct=80) -> list:
    clusters = components(range(len(rows)), links(rows, shingle_size, threshold_pct))
    min_doc_ids = {
        i: min({rows[j][0] for j in cluster} - {None}, default=None)
        for i, cluster in clusters.items()
    }
    return [
        (doc_id, len(shingle_set(text, shingle_size)), min_doc_ids[i], len(clusters[i]))
        for i, (doc_id, text) in enumerate(rows)
    ]


def remove_duplicate_substrings(rows, width) -> list:
    """Return (doc_id, n_bytes, n_removed, number of removed spans, remaining bytes) for each document."""
    encoded = [(text or "").encode() for _, text in rows]
    counts = Counter(
        data[start : start + width]
        for data in encoded
        for start in range(len(data) - width + 1)
    )
    results = []
    for (doc_id, _), data in zip(rows, encoded):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if counts[data[start : start + width]] > 1:
                removal_mask[start : start + width] = b"\1" * width
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(removal_mask),
                sum(flag for flag, _ in groupby(removal_mask)),
                remaining,
            )
        )
    return results


def compute_mix_targets(sizes: dict, weights: dict, max_repeats=3) -> dict:
    """Allocate the total word count by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / (sum(uncapped.values()) or 1)
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped
            if targets[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def fit_kneser_ney(texts, order, alphabet_size):
    """Fit a textbook Kneser-Ney model and return a function giving P(last character | context) for an n-gram."""
    counts = {order: Counter()}
    for text in texts:
        padded = " " * (order - 1) + "".join(
            word + " " for word in re.findall(r"[^\W\d_]+", text.lower())
        )
        counts[order].update(
            padded[start : start + order] for start in range(len(padded) - order + 1)
        )
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    counts_by_context = defaultdict(list)
    for ngram_counts in counts.values():
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / alphabet_size
        next_counts = counts_by_context.get(ngram[:-1])
        count_of_counts = Counter(counts[len(ngram)].values())
        if not next_counts:
            return probability(ngram[1:])
        discount = min(
            max(
                count_of_counts[1]
                / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
                0.1,
            ),
            0.9,
        )
        return (
            max(counts[len(ngram)][ngram] - discount, 0)
            + discount * len(next_counts) * probability(ngram[1:])
        ) / sum(next_counts)

    return probability


def find_verbatim_leaks(rows, items) -> set:
    """Return the (doc_id, item_id) pairs where the item's words appear consecutively in the document."""

    def normalize(text):
        return " " + " ".join(re.findall(r"[^\W_]+", (text or "").lower())) + " "

    doc_texts = [(key, normalize(text)) for key, text in rows]
    item_texts = [(key, normalize(text)) for key, text in items]
    return {
        (doc_id, item_id)
        for doc_id, text in doc_texts
        for item_id, item in item_texts
        if item in text
    }


def best_fit_decreasing(lengths, capacity) -> int:
    """Return the number of bins used by best-fit-decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


@cache
def _load_tokenizers(a_path, b_path):
    byte_tokenizer = Tokenizer.from_file(a_path)
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=b_path)


def align_tokens(text, a_path, b_path) -> list:
    """Return (end byte offset, A token ids, B token ids) for each aligned group."""
    a, b = _load_tokenizers(a_path, b_path)
    encoding = a.encode(f" {text}", add_special_tokens=False)
    b_ids = b.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[3:5], 16)])
            if b.is_byte(token_id)
            else piece.replace("\u2581", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(b.id_to_piece, b_ids))
    ]
    if (
        not text
        or b"".join(b_bytes) != f" {text}".encode()
        or a.decode(encoding.ids) != f" {text}"
    ):
        return []
    # A byte-level token has one character per byte.
    a_ends, b_ends = (
        list(accumulate(map(len, tokens))) for tokens in (encoding.tokens, b_bytes)
    )
    boundaries = sorted(set(a_ends) & set(b_ends))
    groups = [(boundary - 1, [], []) for boundary in boundaries]
    for side, ids, ends in ((1, encoding.ids, a_ends), (2, b_ids, b_ends)):
        for token_id, end in zip(ids, ends):
            groups[bisect_left(boundaries, end)][side].append(token_id)
    return groups


def build_alignment_report(rows, a_path, b_path) -> list:
    aligned = [
        (doc_id, [group[1:] for group in align_tokens(text, a_path, b_path)])
        for doc_id, text in rows
    ]
    counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = Counter()
    report = []
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, groups in aligned:
        link_counts = [(counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        sizes = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(link_counts),
        )
        totals = sum(count == max_count for count, max_count in link_counts), sum(
            count for count, _ in link_counts
        )
        report.append(
            (
                doc_id,
                *sizes,
                *totals,
                serialized and sha256(serialized.encode()).hexdigest(),
            )
        )
    return report


def group_turns_by_conversation(rows) -> dict:
    """Group (conv_id, turn, role, text) rows into an ordered list of (role, text) per conversation."""
    conversations = defaultdict(list)
    for conv_id, *_, turn in sorted(
        (c, t is not None, t or 0, (r or "", x or "")) for c, t, r, x in rows
    ):
        conversations[conv_id].append(turn)
    return dict(conversations)


def build_trie_report(conversations: dict) -> list:
    """Build the trie report rows by enumerating every conversation prefix."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    n_children = Counter()
    n_leaves = Counter()
    chars_saved = Counter()
    nodes = []
    for prefix in sorted(members, key=len, reverse=True):
        conv_ids, parent = members[prefix], prefix[:-1]
        leaves = n_leaves[prefix] or 1
        subtree_savings = chars_saved[prefix] + (len(conv_ids) - 1) * len(
            prefix[-1][1] if prefix else ""
        )
        terminal_hash = sha256(
            ",".join(
                str(key) for key in conv_ids if len(conversations[key]) == len(prefix)
            ).encode()
        )
        id_fields = conv_ids[0], len(prefix), members[parent][0] if prefix else None
        nodes.append(
            (
                *id_fields,
                len(conv_ids),
                n_children[prefix],
                leaves,
                subtree_savings,
                terminal_hash.hexdigest(),
            )
        )
        n_children[parent] += 1
        n_leaves[parent] += leaves
        chars_saved[parent] += subtree_savings
    return nodes


def remove_duplicate_lines(rows, window_size=3) -> list:
    """Remove line windows that have already been seen and return (doc_id, remaining text), ordered by doc_id."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        for start in range(len(non_blank) - window_size + 1):
            line_numbers, contents = zip(*non_blank[start : start + window_size])
            if contents in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(contents)
        results.append(
            (
                doc_id,
                "\n".join(
                    line for line_no, line in enumerate(lines) if line_no not in removed
                ),
            )
        )
    return results
