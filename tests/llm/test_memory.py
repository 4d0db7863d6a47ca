"""Memory that workers keep between batches."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import tillroll

# A process of its own, so that no other test's memory counts.
KEPT = """
import re
from pathlib import Path
import numpy as np, pyarrow as pa
from tillroll.llm.arrays import text_blocks

def used():
    return int(re.search(r"Anonymous:\\s+(\\d+)", Path("/proc/self/smaps_rollup").read_text())[1]) / 1024

list(text_blocks(pa.array(["a"])))
before = used()
numbers = pa.array(np.zeros(100_000))
batches = [pa.concat_arrays([numbers, numbers]) for _ in range(100)]
del batches
list(text_blocks(pa.array(["a"])))
print(used() - before)
"""


def test_memory_of_earlier_batches_is_given_back():
    root = Path(tillroll.__file__).parents[1]
    kept = subprocess.run([sys.executable, "-c", KEPT], cwd=root, capture_output=True, text=True, check=True).stdout
    assert float(kept) < 40  # of 160 MB
