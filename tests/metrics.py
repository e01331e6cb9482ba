"""Collect stage input and shuffle metrics from the Spark status store."""

from contextlib import contextmanager


@contextmanager
def stage_totals(spark):
    """Yield a dict that is populated on exit with input and shuffle write totals for the stages run in the block."""
    scala_context = spark._jsc.sc()

    def iter_stages_newest_first():
        scala_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            scala_context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    totals = {"inputRecords": 0, "shuffleWriteRecords": 0, "shuffleWriteBytes": 0}
    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    yield totals
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        for metric in totals:
            totals[metric] += getattr(stage, metric)()
