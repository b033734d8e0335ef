"""Where the tests find their tables."""

import os


def data_dir(sf: str) -> str:
    """The table folder of a scale, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)
