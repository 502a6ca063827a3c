import subprocess
import sys

from pyspark import cloudpickle

from pollhouse.llm import (
    bpe,
    decontamination,
    latent_index,
    ngram_counts,
    secret_scan,
    token_files,
)

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = (
    "import pickle, sys; sys.modules['pollhouse'] = None; pickle.load(sys.stdin.buffer)"
)


def test_task_classes_unpickle_on_executor_without_package_installed():
    classes = [
        bpe.Vocabulary,
        decontamination._LeakDetector,
        latent_index.LatentIndex,
        ngram_counts.TokenBlock,
        secret_scan._SecretScanner,
        token_files._Encoder,
    ]
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        input=cloudpickle.dumps(classes),
        check=True,
    )
