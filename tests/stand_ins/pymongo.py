"""Fake MongoDB client that records calls as JSON files in the directory passed as its URI."""

import json
import uuid
from contextlib import nullcontext
from pathlib import Path


def ReplaceOne(query_filter, document, upsert=False):
    return {"match": query_filter, "document": document, "upsert": upsert}


def MongoClient(log_dir):
    return nullcontext(_CallRecorder(log_dir, []))


class _CallRecorder:
    def __init__(self, log_dir, place):
        self.folder, self.place = log_dir, place

    def __getitem__(self, name):
        return _CallRecorder(self.folder, [*self.place, name])

    def count_documents(self, null_fields):
        calls = [
            json.loads(path.read_text()) for path in Path(self.folder).glob("*.json")
        ]
        namespaces = [
            self.place,
            *(call["on"] for call in calls if call["argument"] == self.place[1]),
        ]
        docs_by_id = {
            request["match"]["_id"]: request["document"]
            for call in calls
            if call["method"] == "bulk_write" and call["on"] in namespaces
            for request in call["argument"]
        }
        return sum(
            dict.fromkeys(null_fields).items() <= doc.items()
            for doc in docs_by_id.values()
        )

    def __getattr__(self, method):
        def record_call(argument, **options):
            call = {"on": self.place, "method": method, "argument": argument, **options}
            (Path(self.folder) / f"{uuid.uuid4().hex}.json").write_text(
                json.dumps(call)
            )

        return record_call
