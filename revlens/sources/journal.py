"""A durable record of paid calls, written one by one as they are made.

Each call becomes a small file in a shared folder before the next call starts.  A
task that runs again, or a later run of the job, finds the calls of a request
there and goes on behind them instead of paying for them again.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from revlens.session import open_folder


class CallJournal:
    """The journal below ``folder``; every executor must see that folder."""

    def __init__(self, folder: str):
        self.store, self.root = open_folder(folder)

    def request(self, *key: str) -> RequestJournal:
        """The calls of one request; requests with equal keys are the same one."""
        name = hashlib.sha256(json.dumps(key).encode()).hexdigest()
        return RequestJournal(self.store, f"{self.root}/{name[:2]}/{name}")


class RequestJournal:
    def __init__(self, store, root: str):
        from pyarrow import fs

        self.store, self.root, self.calls = store, root, {}
        for found in store.get_file_info(fs.FileSelector(root, allow_not_found=True)):
            if not found.base_name.startswith("."):
                with store.open_input_stream(found.path) as f:
                    self.calls[found.base_name] = json.loads(f.read())

    def get(self, call: str) -> dict | None:
        """What became of a call, or None if it was never made."""
        return self.calls.get(call)

    def put(self, call: str, result: dict) -> None:
        """Record a call.  Its file appears whole or not at all."""
        self.store.create_dir(self.root, recursive=True)
        part = f"{self.root}/.{call}.{uuid.uuid4().hex}"
        with self.store.open_output_stream(part) as f:
            f.write(json.dumps(result).encode())
        self.store.move(part, f"{self.root}/{call}")
        self.calls[call] = result
