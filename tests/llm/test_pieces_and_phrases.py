"""SentencePiece encoding against the library, phrases against plain counts."""

import os
import random

import numpy as np
import pytest

from llm import corpus
from tickline.llm import phrases, pieces

ODD = ["", " ", "  a  b ", "▁x▁ ", "</s> <s>", "\0", "é́ﬁ漢字かな" * 9, "🙂🙂 a\n\n\t b", "<0x0A>", "x" * 3000, " " * 70, "Å ﬃ ㌀ ½  ｱﾞ   　x ", None]


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts():
    dice = random.Random(2)
    return ODD + ["".join(dice.choices("aé ▁漢🙂\n1eth ", k=dice.randint(1, 60))) for _ in range(300)]


def test_ids_and_decoded_texts_are_the_librarys(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model_file())
    rows = list(enumerate(texts())) + [(None, "no id"), (3, "again")]
    encoded = pieces.encode_pieces(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), model_file())
    found = pieces.decode_pieces(encoded, model_file()).collect()
    wanted = sorted((str(d), library.encode(t or "", add_bos=True, add_eos=True)) for d, t in rows)
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in found) == wanted
    for r in found:
        ids, spans = np.frombuffer(r.ids, "<u4").tolist(), np.frombuffer(r.spans, "<u8").reshape(-1, 2)
        assert r.text == library.decode(ids) and len(ids) == len(spans)


def test_spans_cover_the_text_in_order():
    encoder = pieces.Encoder(model_file())
    for text in filter(None, texts()):
        _, spans = encoder.encode(text)
        assert spans[0][0] == 0 and spans[-1][1] == len(text.encode())
        assert (spans[1:, 0] == spans[:-1, 1]).all()


@pytest.mark.parametrize("rule", ["identity", "nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
def test_compiled_character_maps(rule):
    """The maps that the library ships normalise as they do there."""
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

    library = SentencePieceNormalizer(rule_name=rule)
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(library.serialized_model_proto())
    encoder = pieces.Encoder(model_file())
    encoder.rules = model.normalizer_spec
    encoder.map = pieces.CharacterMap(encoder.rules.precompiled_charsmap) if encoder.rules.precompiled_charsmap else None
    for text in filter(None, texts()):
        normal, starts = encoder.normalise(text)
        assert normal == library.normalize(text) and len(starts) == len(normal) + 1
        characters = [len(text.encode()[:at].decode()) for at in starts]
        assert characters[1:] == library.normalize(text, with_offsets=True)[1][1:]


def test_no_documents(spark):
    none = spark.createDataFrame([], corpus.SCHEMA)
    assert pieces.decode_pieces(pieces.encode_pieces(none, model_file()), model_file()).count() == 0
    assert phrases.collocations(none).count() == 0


def spoken(seed=4):
    """Few words, so that phrases repeat, with breaks, tabs and odd languages."""
    dice = random.Random(seed)
    words = ["The", "the", "of", "É", "é", "\x1c", "a-b", "new", "york", "new york", "x\ty"]
    rows = []
    for i in range(80):
        text = "".join(dice.choice(words) + dice.choice([" ", " ", " ", "  ", ". ", "\n", ",", "\x0b"]) for _ in range(dice.randint(0, 90)))
        rows.append((i % 75, text, dice.choice(["en", "en", "en", "und", None, ""]), None, 0, "", ""))
    return rows + [(1, None, "xx", None, 0, "", ""), (None, "the of the of", "en", None, 0, "", "")] + rows[:4]


@pytest.mark.parametrize("min_count", [3, 10])
def test_collocations(spark, min_count):
    rows = spoken()
    docs = spark.createDataFrame(rows, corpus.SCHEMA).repartition(5)
    found = {tuple(r) for r in phrases.collocations(docs, min_count).collect()}
    assert found == corpus.collocations(rows, min_count) and len(found) > 20


def test_shared_fingerprints_are_counted_by_their_text(spark):
    """With ten bits, most phrases share a fingerprint with another."""
    docs = spark.createDataFrame(spoken(), corpus.SCHEMA).repartition(2)
    strong, weak = (sorted(map(tuple, phrases.frequent_phrases(docs, 4, bits=bits)[0].collect())) for bits in (64, 10))
    assert strong == weak and strong
