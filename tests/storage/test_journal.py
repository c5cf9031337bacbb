def test_journal_returns_pending_batches_oldest_first(warehouse):
    assert warehouse.journal("job").latest() is None
    batches = [warehouse.journal("job").add({"number": number}) for number in range(11)]
    journal = warehouse.journal("job")
    assert journal.latest() == {"number": 10}
    assert list(journal.entries(skip=batches[:8])) == batches[8:]
    assert warehouse.journal("other").entries() == {}


def test_checklist_persists_completed_items(warehouse):
    assert warehouse.checklist("job").open_among("ab") == {"a", "b"}
    warehouse.checklist("job").tick("aab")
    assert warehouse.checklist("job").open_among("abc") == {"c"}
