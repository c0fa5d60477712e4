import pytest

from tarmac import AIRPORTS, Field, RecordSpec


def test_airport_spec_field_counts_and_key_label():
    stages = AIRPORTS.raw_fields, AIRPORTS.fed_fields, AIRPORTS.schema
    assert [len(stage) for stage in stages] == [14, 12, 13]
    assert AIRPORTS.key_label == "Airport ID"


@pytest.mark.parametrize(
    "fields",
    [
        (Field("other", required=True),),
        (Field("id"),),
        (Field("id", required=True, nullable=True),),
        (Field("id", required=True), Field("id")),
        (Field("id", required=True, raw="undeclared"),),
    ],
)
def test_rejects_inconsistent_specs(fields):
    with pytest.raises(ValueError):
        RecordSpec("id", fields)
