import random

import pytest
import sentencepiece
from texts import frame, made_up

from barworks.llm.pieces import PieceCodec, decode_pieces, default_model, encode_pieces


def test_ids_equal_the_library_and_decode(spark):
    rows = made_up(1)
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    encoded = encode_pieces(frame(spark, rows), default_model())
    found = {r.doc_id: r for r in encoded.collect()}
    for i, text in rows:
        ids = library.encode(text or "")
        assert found[i].ids == ids and found[i].n_tokens == len(ids)
        assert found[i].round_trip == (library.decode(ids) == (text or ""))
    decoded = {r.doc_id: r.text for r in decode_pieces(encoded, default_model()).collect()}
    assert all(decoded[i] == library.decode(found[i].ids) for i, _ in rows)
    assert encode_pieces(frame(spark, []), default_model()).count() == 0


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_unigram_models_take_the_best_sum(workdir, byte_fallback):
    """The model's pieces and scores are written out by hand, not trained."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    rng = random.Random(3)
    model = pb.ModelProto.FromString(open(default_model(), "rb").read())
    kinds = pb.ModelProto.SentencePiece
    del model.pieces[:]
    model.trainer_spec.model_type = pb.TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = byte_fallback
    for text, kind in (("<unk>", kinds.UNKNOWN), ("<s>", kinds.CONTROL), ("</s>", kinds.CONTROL)):
        model.pieces.add(piece=text, score=0, type=kind)
    for b in range(256 if byte_fallback else 0):
        model.pieces.add(piece=f"<0x{b:02X}>", score=0, type=kinds.BYTE)
    for text in sorted({"▁" * rng.randint(0, 1) + "".join(rng.choices("abcd", k=rng.randint(1, 4))) for _ in range(150)} | {"▁", *"abcd"}):
        model.pieces.add(piece=text, score=-rng.uniform(1, 9) * len(text) ** 0.5, type=kinds.NORMAL)
    path = f"{workdir}/unigram.model"
    with open(path, "wb") as f:
        f.write(model.SerializeToString())
    library, codec = sentencepiece.SentencePieceProcessor(model_file=path), PieceCodec(path)
    for _ in range(300):
        text = "".join(rng.choices("aabbccdd  é", k=rng.randint(0, 40)))
        assert codec.encode(text).tolist() == library.encode(text)
