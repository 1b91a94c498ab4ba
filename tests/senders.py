"""Senders used by the delivery tests. The queue they stand for is made up."""

import json
import os
import uuid


class FolderSender:
    """Writes each message to its own file and reports success, except for bodies
    holding ``fail_marker``, which get status 500."""

    def __init__(self, folder, fail_marker=None):
        self.folder = folder
        self.fail_marker = fail_marker
        os.makedirs(folder, exist_ok=True)

    def send(self, queue, body, group_id, dedup_id):
        if self.fail_marker and self.fail_marker in body:
            return 500
        with open(os.path.join(self.folder, uuid.uuid4().hex + ".json"), "w", encoding="utf-8") as fh:
            json.dump({"queue": queue, "body": body, "group_id": group_id, "dedup_id": dedup_id}, fh)
        return 200


class RaisingSender:
    def send(self, queue, body, group_id, dedup_id):
        raise ConnectionError("queue unreachable")


class FlakySender(FolderSender):
    """Fails for good for feeds ending in 0, at a message's first attempt for those ending
    in 1 or 2, and leaves a note of every attempt."""

    def send(self, queue, body, group_id, dedup_id, attributes):
        super().send(queue, json.dumps(attributes), group_id, dedup_id)
        digit = abs(attributes["batch_config_sk"]) % 10
        if digit == 0:
            raise ConnectionError("no such queue")
        return 500 if digit < 3 and attributes["attempt"] == 1 else 200


def sent_messages(folder):
    if not os.path.isdir(folder):
        return []
    out = []
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            out.append(json.load(fh))
    return out
