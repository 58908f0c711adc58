"""A client of a scored-set store, made up for the tests: every set is a file."""

import glob
import json
import os
import sys
import uuid

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileBoardClient:
    def __init__(self, folder):
        self.folder = folder
        self.sets = {}

    def _path(self, set_key):
        return os.path.join(self.folder, set_key.replace(":", "-") + ".json")

    def replace(self, set_key, score, member):
        if set_key not in self.sets:
            path = self._path(set_key)
            self.sets[set_key] = dict(json.load(open(path))) if os.path.exists(path) else {}
        self.sets[set_key][repr(score)] = member

    def close(self):
        for set_key, members in self.sets.items():
            staged = os.path.join(self.folder, uuid.uuid4().hex)
            with open(staged, "w") as file:
                json.dump(list(members.items()), file)
            os.replace(staged, self._path(set_key))


def read_boards(folder):
    """``{(set key, score): member}`` of all sets in ``folder``."""
    found = {}
    for path in glob.glob(os.path.join(folder, "*.json")):
        set_key = os.path.basename(path)[:-len(".json")].replace("-", ":", 1)
        with open(path) as file:
            found.update({(set_key, float(score)): member for score, member in json.load(file)})
    return found
