"""Repeated passages, phrases and conversation tries against brute force, on rows made up here."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from citelink.llm.collocations import collocations
from citelink.llm.prefix_trie import prefix_trie
from citelink.llm.repeated_spans import drop_repeated_spans
from pyspark.sql import functions as F

WORDS = [a + b for a in ("ka", "Lo", "mi", "né") for b in ("ra", "ben", "dor", "fil")]


def passages(rng, words, count):
    """Texts that share long passages, cut at any place, with white space of all kinds."""
    shared = [[rng.choice(words) for _ in range(rng.randrange(5, 60))] for _ in range(8)]
    texts = []
    for _ in range(count):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            passage = rng.choice(shared)
            start = rng.randrange(len(passage))
            parts += passage[start : start + rng.randrange(40)] + [f"own{rng.random()}"] * rng.randrange(3)
        texts.append("".join(w + rng.choice([" ", " ", "\n", "\t "]) for w in parts))
    return texts


def without_repeats(texts, span):
    """Words that stay, by looking at every run of every text."""
    first, split = {}, {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts}
    for i in sorted(split):
        for at in range(len(split[i]) - span + 1):
            first.setdefault(tuple(split[i][at : at + span]), i)
    kept = {}
    for i, words in split.items():
        gone = set()
        for at in range(len(words) - span + 1):
            if first[tuple(words[at : at + span])] < i:
                gone.update(range(at, at + span))
        kept[i] = (" ".join(w for at, w in enumerate(words) if at not in gone), len(words), len(gone))
    return kept


def test_repeated_passages_equal_brute_force(documents):
    rng = random.Random(7)
    loop = "to be or not " * 30
    texts = ["", None, " \n ", "short text", loop, loop + "that", "to be or not " * 3000] + passages(rng, WORDS, 150)
    texts += [texts[9], texts[20], texts[20]]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = documents(rows).withColumn("n_words", F.lit("clash")).withColumn("version", F.lit(1)).withColumn("a.b", F.lit(2))
    for span in (5, 13):
        found = drop_repeated_spans(docs, span)
        assert set(found.columns) == set(docs.columns) | {"n_removed"}
        assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in found.collect()} == without_repeats(rows, span)


def test_repeated_passages_of_odd_rows(documents):
    text = " ".join(WORDS)
    rows = [(None, text), (3, text), (3, text), (3, "another text of this id"), (5, text), (None, None)]
    found = Counter((r["doc_id"], r["text"]) for r in drop_repeated_spans(documents(rows)).collect())
    assert found == Counter([(None, text), (3, text), (3, text), (3, "another text of this id"), (5, ""), (None, "")])
    assert drop_repeated_spans(documents([])).count() == 0


def phrases(rows, least, top):
    """All counts and scores from every run of words."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for at in range(len(words)):
                for size in range(1, min(4, len(words) - at) + 1):
                    counts[lang or "und"][tuple(words[at : at + size])] += 1
    found = set()
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for phrase, a in candidates.items():
            for size in range(2, len(phrase)):
                for at in range(len(phrase) - size + 1):
                    inside[phrase[at : at + size]] = max(inside[phrase[at : at + size]], a)
        ranked = []
        for phrase, a in candidates.items():
            if 100 * inside[phrase] < 80 * a:
                score, k = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for place, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top]):
            found.add((lang, place + 1, phrase.decode(), -a, left, right, total[lang], -score))
    return found


def test_phrases_equal_brute_force(spark):
    rng = random.Random(8)
    fixed = ["in the end", "Mi Ben dor FIL", "né né né", "ra ra"]
    rows = [("en", None), (None, ""), ("de", "only once"), ("en", "a, b. c")]
    for _ in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else rng.choice(WORDS) for _ in range(rng.randrange(40))]
        rows.append((rng.choice(["en", "fr", None]), "".join(p + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ": "]) for p in parts)))
    docs = spark.createDataFrame([(lang, text, i) for i, (lang, text) in enumerate(rows)], "lang string, text string, f int")
    for top in (2000, 7):
        assert {tuple(r) for r in collocations(docs, least=10, top=top).collect()} == phrases(rows, 10, top)
    assert collocations(docs.limit(0)).count() == 0


def trie(conversations):
    """Every node from the list of its members."""
    members, below = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                below[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved, found = {}, {}, Counter()
    for node in sorted(members, key=len, reverse=True):
        convs = members[node]
        leaves[node] = sum(leaves[x] for x in below[node]) or 1
        saved[node] = sum(saved[x] for x in below[node]) + ((len(convs) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        found[
            (min(convs), len(node), above, len(convs), len(below[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())
        ] += 1
    return found


def test_conversation_trie_equals_brute_force(spark):
    # Made-up chats: few different turns, so that most beginnings are shared, and one chat that a third repeat.
    rng = random.Random(9)
    turns = [("user", "hi"), ("assistant", "hello there"), ("user", ""), ("", "né"), ("user", "bye")]
    common = [turns[0], turns[1], turns[4], turns[1]]
    chats = {c: common if c % 3 == 0 else [rng.choice(turns) for _ in range(rng.randrange(6))] for c in range(-5, 700)}
    chats[1000] = [turns[0]] * 500
    empty = lambda text, at: None if not text and at % 2 else text
    rows = [(c, at or None, empty(role, at), empty(text, at), 1) for c, chat in chats.items() for at, (role, text) in enumerate(chat)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert Counter(tuple(r) for r in prefix_trie(table, ids).collect()) == trie(chats)
    assert Counter(tuple(r) for r in prefix_trie(table).collect()) == trie({c: chat for c, chat in chats.items() if chat})
    assert prefix_trie(table.limit(0)).count() == 0
