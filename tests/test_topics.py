from barworks.sources.topics import MAX_OFFSETS_PER_TRIGGER, PRODUCER_OPTIONS, KafkaTopic


def test_kafka_reader_starts_earliest_and_tolerates_lost_offsets():
    opts = KafkaTopic("daily_bars", "broker:9092")._reader_options(fail_on_data_loss=False)
    assert opts["subscribe"] == "daily_bars" and opts["startingOffsets"] == "earliest"
    assert opts["failOnDataLoss"] == "false" and opts["kafka.bootstrap.servers"] == "broker:9092"
    assert MAX_OFFSETS_PER_TRIGGER > 0


def test_producer_delivery_settings():
    assert PRODUCER_OPTIONS["kafka.acks"] == "all" and PRODUCER_OPTIONS["kafka.retries"] == "3"
    assert PRODUCER_OPTIONS["kafka.linger.ms"] == "5" and PRODUCER_OPTIONS["kafka.batch.size"] == "16384"
