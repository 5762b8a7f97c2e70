import os

import pytest
from sentencepiece import SentencePieceProcessor
from wipeledger.llm.piece_model import DEFAULT_MODEL, PieceModel, read_piece_model


@pytest.fixture(scope="session")
def corpus_dir(samples) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="session")
def model(model_path) -> PieceModel:
    return read_piece_model(model_path)


@pytest.fixture(scope="session")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)
