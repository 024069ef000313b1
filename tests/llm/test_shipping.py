"""Test that task code is pickled by value, since executors may not have the package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from kinemill.llm import letter_tree, main_text, warc_format
from kinemill.llm.bpe import BytePairCodec
from kinemill.llm.gray_index import GrayTree
from kinemill.llm.impact_index import ImpactIndex
from kinemill.llm.language import LanguageModel
from kinemill.llm.licences import LicenceClassifier
from kinemill.llm.pseudo_likelihood import MaskedLanguageModel
from kinemill.llm.transducer import CountingTransducer


def test_models_and_indexes_unpickle_without_package_installed(tmp_path):
    task_dependencies = [
        BytePairCodec,
        GrayTree,
        ImpactIndex,
        LanguageModel,
        LicenceClassifier,
        MaskedLanguageModel,
    ]
    task_dependencies += [
        main_text.main_text,
        warc_format,
        CountingTransducer,
        letter_tree,
    ]
    script = "import pickle, sys; sys.modules['kinemill'] = None; pickle.load(sys.stdin.buffer)"
    command = [sys.executable, "-c", script]
    subprocess.run(
        command, input=cloudpickle.dumps(task_dependencies), cwd=tmp_path, check=True
    )
