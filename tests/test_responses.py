import json

import pyarrow as pa

from homeledger.sources import responses


def test_many_responses_are_handed_on_in_small_batches(monkeypatch):
    """What a task holds depends on the size of a response, not on how many there are."""
    monkeypatch.setattr(responses, "PORTION", 10_000)
    bodies = [json.dumps({"observations": [{"date": "2026-01-01", "value": str(n)}] * 40})
              for n in range(30)]
    bodies[3:5] = [None, '{"observations": [']  # made up: no body, and one that was cut off
    batch = pa.RecordBatch.from_pydict({"response_id": list(range(30)), "body": bodies})

    found = list(responses._with_elements(iter([batch])))

    assert max(b.nbytes for b in found) < 20_000
    table = pa.Table.from_batches(found).to_pydict()
    assert table["response_id"] == list(range(30))
    assert table["elements"] == [responses.observation_elements(b) for b in bodies]
