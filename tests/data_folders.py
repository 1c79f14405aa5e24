"""Where the tests find their tables."""

import os


def data_dir(name: str) -> str:
    """A folder of tables, such as ``sf0.001`` or ``odd``, below the one that ``TEST_DATA_DIR`` names."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
