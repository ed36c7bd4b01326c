"""Settings of the jobs, with production defaults, and their TOML file."""

import dataclasses
import tomllib
from dataclasses import dataclass
from fractions import Fraction
from pathlib import Path
from typing import Any, TypeVar

DEFAULT_SEED = 42

_Section = TypeVar("_Section")


@dataclass(frozen=True)
class SplitShares:
    """Shares of the train and validation splits; the test split takes the rest."""

    train: float = 0.8
    val: float = 0.1

    def __post_init__(self) -> None:
        train, val = self.exact()
        if train < 0 or val < 0 or train + val > 1:
            raise ValueError(
                f"Split shares must not be negative or add up to more than 1: {self}"
            )

    def exact(self) -> tuple[Fraction, Fraction]:
        """The two shares as the decimals they were written as, so that counts never fall one short."""
        return Fraction(str(self.train)), Fraction(str(self.val))


@dataclass(frozen=True)
class CleaningRules:
    """Which catalog rows may enter silver."""

    excluded_subset: str = "uncertain artist"
    min_side: int = 200
    max_side: int = 10_000


@dataclass(frozen=True)
class GoldSettings:
    """How silver is balanced, encoded and split."""

    max_per_style: int = 3000
    min_artist_works: int = 10
    shares: SplitShares = SplitShares()
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class BlendSettings:
    """How a top picture is laid over a hidden one.

    Opacity varies per pixel by up to ``unevenness`` before it is smoothed over ``smoothing_sigma`` pixels. The mask
    is white where it stays below ``opaque_from``. ``grain`` is the ageing noise's deviation as a share of 255.
    """

    unevenness: float = 0.05
    smoothing_sigma: float = 8.0
    min_opacity: float = 0.05
    max_opacity: float = 0.95
    opaque_from: float = 0.85
    grain: float = 0.015


@dataclass(frozen=True)
class SynthesisSettings:
    """How many training pairs are made, and how. Without ``pairs``, their number follows the size of the release."""

    pairs: int | None = None
    pairs_per_work: int = 4
    picture_side: int = 224
    alpha_min: float = 0.6
    alpha_max: float = 0.9
    shares: SplitShares = SplitShares()
    blend: BlendSettings = BlendSettings()
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class LossSettings:
    """Each task's weight in the total loss, and the label smoothing of the class tasks."""

    style: float = 1.0
    artist: float = 1.0
    genre: float = 1.0
    hidden: float = 2.0
    heatmap: float = 3.0
    label_smoothing: float = 0.1

    def weight(self, task: str) -> float:
        """A task's weight in the total loss."""
        return getattr(self, task)


@dataclass(frozen=True)
class AugmentSettings:
    """The ranges that training pictures are varied in. Areas are shares of the picture; aspects are width/height."""

    crop_area: tuple[float, float] = (0.8, 1.0)
    crop_aspect: tuple[float, float] = (3 / 4, 4 / 3)
    flip_chance: float = 0.5
    color_factor: tuple[float, float] = (0.8, 1.2)
    max_hue_turn: float = 0.05
    max_degrees: float = 10.0
    max_shift: float = 0.05
    erase_chance: float = 0.25
    erase_area: tuple[float, float] = (0.02, 0.1)
    erase_aspect: tuple[float, float] = (1 / 3.3, 1 / 0.3)
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class ModelSizes:
    """The widths of a new model. Features follow the stored ones, and a head grows to the classes that it meets."""

    features: int = 32
    encoder: int = 96
    style: int = 27
    artist: int = 64
    genre: int = 27
    heatmap_side: int = 16


@dataclass(frozen=True)
class TrainingSettings:
    """One training run.

    ``replicas`` copies of the model learn side by side, each in its own task, and are averaged after at most
    ``steps_per_average`` batches each. Raise the former to use a larger cluster; it is part of what decides the result.
    With ``start_competes``, the model that the run starts from is the first best checkpoint.
    """

    epochs: int = 30
    patience: int = 7
    batch_size: int = 32
    replicas: int = 4
    steps_per_average: int = 250
    learning_rate: float = 0.05
    momentum: float = 0.9
    weight_decay: float = 0.01
    dropout: float = 0.0
    mixup_alpha: float = 0.0
    max_gradient_norm: float = 1.0
    freeze_layers: int = 0
    start_competes: bool = False
    loss: LossSettings = LossSettings()
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        counts = (
            self.epochs,
            self.patience,
            self.batch_size,
            self.replicas,
            self.steps_per_average,
        )
        if min(counts) < 1 or not 0 <= self.dropout < 1:
            raise ValueError(
                f"Epochs, patience, sizes and steps start at 1, and dropout lies in [0, 1): {self}"
            )

    @property
    def frozen_units(self) -> int:
        """How many of the encoder's first units do not learn. Eight of them count as a layer."""
        return 8 * self.freeze_layers


@dataclass(frozen=True)
class Settings:
    """Everything that the jobs can be told. Each kind of model has its own training section."""

    # Whether a catalog that comes as one CSV file has no line breaks in its values, so that many tasks can read it.
    one_record_per_line: bool = False
    cleaning: CleaningRules = CleaningRules()
    gold: GoldSettings = GoldSettings()
    synthesis: SynthesisSettings = SynthesisSettings()
    augment: AugmentSettings = AugmentSettings()
    sizes: ModelSizes = ModelSizes()
    head_training: TrainingSettings = TrainingSettings()
    heatmap_training: TrainingSettings = TrainingSettings()
    tuning: TrainingSettings = TrainingSettings(epochs=10)
    picture_training: TrainingSettings = TrainingSettings(
        replicas=8, learning_rate=0.003
    )
    finetuning: TrainingSettings = TrainingSettings(
        learning_rate=0.0001,
        dropout=0.5,
        mixup_alpha=0.2,
        freeze_layers=10,
        start_competes=True,
    )
    network_tuning: TrainingSettings = TrainingSettings(epochs=10, mixup_alpha=0.2)


def load_settings(path: str | Path) -> Settings:
    """Read a TOML file whose tables and keys override the defaults of :class:`Settings`."""
    return _apply_overrides(
        Settings(), tomllib.loads(Path(path).read_text(encoding="utf-8"))
    )


def _apply_overrides(section: _Section, values: dict[str, Any]) -> _Section:
    unknown = values.keys() - {field.name for field in dataclasses.fields(section)}
    if unknown:
        raise ValueError(
            f"{type(section).__name__} has no setting named {', '.join(sorted(unknown))}"
        )
    changes = {
        name: (
            _apply_overrides(getattr(section, name), value)
            if isinstance(value, dict)
            else value
        )
        for name, value in values.items()
    }
    return dataclasses.replace(section, **changes)
