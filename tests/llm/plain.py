"""Brute-force reference implementations of the corpus operators, written for clarity over speed."""

import math
import re
import string
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from nightledger.llm.encoding import tokenizer_path

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowered(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def word_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def shingles(words, n=5):
    return set(word_ngrams(words, min(n, len(words)))) if words else set()


def jaccard_links(sets, threshold_pct=75):
    inverted_index = defaultdict(list)
    for set_id in sorted(sets):
        for element in sets[set_id]:
            inverted_index[element].append(set_id)
    posting_lists = set(map(tuple, inverted_index.values()))
    candidate_pairs = {
        pair for set_ids in posting_lists for pair in combinations(set_ids, 2)
    }
    return {
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    }


def components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def url_verdict(url, rules):
    rest = (url or "").partition("://")[2]
    host = re.split("[/?#]", rest)[0]
    path, host = re.split("[?#]", rest[len(host) :])[0], lowered(host)
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if (host == rule_host or host.endswith(f".{rule_host}"))
        and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def base_quality_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(word_ngrams(words, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(word_ngrams(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def index_benchmark_ngrams(items, n=13):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        for ngram in shingles(alphanumeric_words(text), n):
            ngram_index[ngram].add(item_id)
    return ngram_index


def benchmark_overlap(text, ngram_index):
    words = alphanumeric_words(text)
    matched_positions = set()
    item_ids = set()
    for n in set(map(len, ngram_index)):
        for start, ngram in enumerate(word_ngrams(words, n)):
            if ngram in ngram_index:
                matched_positions.update(range(start, start + n))
                item_ids |= ngram_index[ngram]
    contaminated = len(matched_positions) > 0 and 20 * len(matched_positions) >= len(
        words
    )
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, item_ids - {None})),
        contaminated,
    )


@cache
def tokenizer(name):
    hf_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def encode_text(text, name):
    return tokenizer(name).encode(text or "", add_special_tokens=False)


class KneserNey:
    """Word n-gram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman)."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self._grams(text))
        self.following = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = self._discounts(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        backoff_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 2**32
        if not (next_word_counts := self.following.get(ngram[:-1])):
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = next_word_counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(c, 3)] for c in next_word_counts.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            next_word_counts.values()
        )

    def perplexity(self, text):
        log_probs = [math.log(self.probability(ngram)) for ngram in self._grams(text)]
        return math.exp(-sum(log_probs) / len(log_probs)) if log_probs else None

    def _grams(self, text):
        return word_ngrams(
            [None] * (self.order - 1) + split_on_whitespace(text), self.order
        )

    @staticmethod
    def _discounts(n):
        def estimate_discount(k):
            if not (n[1] + n[2] and n[k]):
                return k / 2
            estimate = k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            return estimate if 0 < estimate < k else k / 2

        return [0, estimate_discount(1), estimate_discount(2), estimate_discount(3)]
