"""Small made-up documents, with odd rows, and plain definitions to compare
the operators with."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import groupby

SPACES = " \t\n\x0b\f\r"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, key string"


def documents(seed=1, n=90):
    """Texts with near and exact copies, shared lines, nulls and empty ones."""
    dice = random.Random(seed)
    words = ["".join(dice.choices("abcdeéß", k=dice.randint(1, 7))) for _ in range(400)]
    shared = [" ".join(dice.choices(words, k=9)) for _ in range(4)]
    texts = [None, "", "one", "One two", " \t\n", "x\n\nx\n", "same words " * 60]
    while len(texts) < n:
        kind = dice.random()
        if kind < 0.35 and len(texts) > 20:
            copy = (dice.choice(texts[7:]) or "").split(" ")
            for _ in range(dice.choice([0, 1, 2, 6])):
                copy[dice.randrange(len(copy))] = dice.choice(words)
            texts.append(" ".join(copy))
        else:
            lines = [" ".join(dice.choices(words, k=dice.randint(3, 30))) for _ in range(dice.randint(1, 9))]
            if kind > 0.6:
                lines.insert(dice.randrange(len(lines)), "  " + dice.choice(shared).upper().replace("É", "é") + "\t")
            texts.append("\n".join(lines))
    sources = ["a", "b", "a", None, "a"]
    return [(i * 3 + 1, t, None, sources[i % 5], 0, "other", "names") for i, t in enumerate(texts)]


def lower(text):
    return text.encode().lower().decode()


def groups(docs, width, percent):
    """Near-duplicate groups by comparing all pairs."""
    sets, parent = {}, {}
    for doc_id, text, *_ in docs:
        words = (text or "").encode().lower().split()
        runs = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}
        sets[doc_id], parent[doc_id] = runs or ({tuple(words)} if words else set()), doc_id

    def top(x):
        return x if parent[x] == x else top(parent[x])

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {d: (len(s), top(d)) for d, s in sets.items()}


def without_shared_lines(docs):
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(SPACES))
    for doc_id, text, *_ in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    drop = lambda doc_id, k: len(k) >= 20 and len(holders[k]) >= 3 and max(holders[k]) != doc_id
    return {d: "\n".join(x for x in (t or "").split("\n") if not drop(d, key(x))) for d, t, *_ in docs}


def measures(text):
    words = [w.decode() for w in (text or "").encode().split()]
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if x.strip(SPACES)]
    return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_tree(leaves, fanout):
    """Root and, per leaf, the siblings before and after it at each level."""
    paths, nodes, width = [[] for _ in leaves], leaves, 1
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            at = i // width
            start = at - at % fanout
            path.append(("".join(nodes[start:at]), "".join(nodes[at + 1 : start + fanout])))
        nodes = [sha256(*nodes[k : k + fanout]) for k in range(0, len(nodes), fanout)]
        width *= fanout
    return nodes[0], paths


def manifest(docs, fanout):
    """Leaf, source root, root and path of every document, as a set."""
    framed = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda d: sha256(*map(framed, (d[0], d[3], d[2], d[4], d[1])))
    source = lambda d: (d[3] is not None, (d[3] or "").encode())
    sources = []
    for _, own in groupby(sorted(docs, key=source), source):
        own = sorted(own, key=lambda d: (d[0] is not None, d[0] or 0, leaf(d)))
        sources.append((own, [leaf(d) for d in own], *hash_tree([leaf(d) for d in own], fanout)))
    root, tops = hash_tree([s[2] for s in sources], fanout)
    return {
        (d[0], own_leaf, subroot, root, tuple(path + top))
        for (own, leaves, subroot, paths), top in zip(sources, tops) for d, own_leaf, path in zip(own, leaves, paths)
    }


def collocations(docs, min_count, top=2000):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", lower(text or "")):
            run = [w for w in re.split("[ \t]+", piece) if w]
            words[lang] += len(run)
            for n in (1, 2, 3):
                counts[lang].update(tuple(run[k : k + n]) for k in range(len(run) - n + 1))
    found = set()
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        scored = []
        for phrase, a in often.items():
            if any(2 * b >= a and phrase in (p[:2], p[1:]) for p, b in often.items() if len(p) == 3 > len(phrase)):
                continue
            parts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        found |= {(lang, k + 1, p.decode(), -a, l, r, words[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(scored)[:top])}
    return found


def source_targets(docs, weights=(5, 2, 1), most=3):
    """Targets by sharing out again what sources above their cap can't take."""
    sizes = Counter()
    for _, text, _, source, *_ in docs:
        sizes[source] += len((text or "").encode().split())
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        share = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / share for s in order}
        above = {s for s in order if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above
