from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from ratebook.llm.queries import BYTE_LEVEL_RANKS, PIECE_MODEL, tokenizer_file
from ratebook.llm.token_alignment import align_tokenizers, link_frequencies

TEXTS = [
    "Hello, world's best  tokens", None, "", "Hello world", "über Straße\n\t字漢🙂 ½", "<|endoftext|> and <s> stay text", " leading", "▁ is no space",
    "hahahaha" * 40, "1234567 89", "Hello world", "    x \x00",
]


def spans(tokens):
    out, at = [], 0
    for i, data in tokens:
        out.append((i, at, at + len(data)))
        at += len(data)
    return out


def expected():
    """Every token compared with every other, byte by byte."""
    byte_level = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    rows = []
    for text in TEXTS:
        whole = f" {text}".encode()
        b = [(i, bytes([i - pieces.piece_to_id("<0x00>")]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text or "")]
        if not text or b"".join(data for _, data in b) != whole:
            rows.append(([], [], [], ""))
            continue
        found = byte_level.encode(f" {text}", add_special_tokens=False)
        at, a = 0, []
        for i, token in zip(found.ids, found.tokens):  # a token's name has one character for each byte
            a.append((i, whole[at : at + len(token)]))
            at += len(token)
        assert at == len(whole)
        a, b = spans(a), spans(b)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        cuts = sorted({e for *_, e in a} & {f for *_, f in b})
        groups = [tuple(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts)]
        rows.append((a, b, links, ";".join("|".join(g) for g in groups)))
    return rows


def test_alignment_equals_comparing_all_tokens(documents):
    rows = expected()
    in_texts = Counter(pair for *_, links, _ in rows for pair in set(links))
    best = {a: max(n for (x, _), n in in_texts.items() if x == a) for a, _ in in_texts}
    aligned = align_tokenizers(documents(*TEXTS), tokenizer_file(BYTE_LEVEL_RANKS), tokenizer_file(PIECE_MODEL))
    for most in (1 << 20, 30, 0):  # with few frequent pairs the others are joined
        got = {r.doc_id: r for r in link_frequencies(aligned, most).collect()}
        assert len(got) == len(TEXTS)
        for i, (a, b, links, groups) in enumerate(rows):
            r = got[i]
            sides = [g.split("|") for g in groups.split(";")] if groups else []
            assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (len(a), len(b), len(sides), len(links), groups), TEXTS[i]
            assert r.n_shared == sum(len(x.split(",")) * len(y.split(",")) for x, y in sides)
            assert r.count_sum == sum(in_texts[p] for p in links) and r.n_best == sum(in_texts[p] == best[p[0]] for p in links)


def test_no_documents(documents):
    aligned = align_tokenizers(documents("x").limit(0), tokenizer_file(BYTE_LEVEL_RANKS), tokenizer_file(PIECE_MODEL))
    assert link_frequencies(aligned).collect() == []
