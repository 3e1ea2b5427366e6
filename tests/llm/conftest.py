import pytest

from tests import support


@pytest.fixture(scope="session")
def documents(medium_dir) -> list[dict]:
    return support.read(medium_dir, "documents").to_pylist()
