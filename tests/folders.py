"""Where the tests find their data."""

import os


def data_dir(scale: str) -> str:
    """The folder of one data scale under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
