import os
import sys
from pathlib import Path

HERE = Path(__file__).resolve()
for folder in (HERE.parents[1], HERE.parents[2]):
    if str(folder) not in sys.path:
        sys.path.insert(0, str(folder))
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(HERE.parents[2]), os.environ.get("PYTHONPATH")]))
