import random

import pytest


@pytest.fixture
def dice() -> random.Random:
    return random.Random(1)


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")
