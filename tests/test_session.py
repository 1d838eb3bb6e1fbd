"""Where jobs write: the session's checkpoint folder and fresh, unique output folders."""

from adlens.session import OUTPUT_DIR_CONF, checkpoint_root, fresh_folder, output_root, scratch_folder
from adlens.sources import tables


def test_checkpoint_folder_comes_from_the_session(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    # Spark checkpoints into a per-application subfolder of the configured one.
    assert configured + "/" in checkpoint_root(spark)


def test_outputs_go_to_fresh_folders(spark):
    root = output_root(spark)
    assert root == spark.conf.get(OUTPUT_DIR_CONF).rstrip("/")
    first, second = fresh_folder(spark, "report"), fresh_folder(spark, "report")
    assert first != second
    assert first.startswith(root + "/report-") and second.startswith(root + "/report-")
    assert scratch_folder(spark, "edges").startswith(checkpoint_root(spark).rstrip("/") + "/scratch/edges-")


def test_intermediate_tables_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before, setting = shuffled(), spark.conf.get(tables.CLEANUP_CONF)
    tables.materialise(spark.range(1000).repartition(5, "id"), "shuffled")
    assert not shuffled() - before
    assert spark.conf.get(tables.CLEANUP_CONF) == setting
