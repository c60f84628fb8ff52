"""Model definitions and their dependency graph."""

from collections import Counter
from collections.abc import Callable, Container, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from marketlake.errors import ConfigurationError
from marketlake.models.staging import StagingView
from marketlake.quality.checks import Check, Unique
from marketlake.storage import WHOLE


@dataclass(frozen=True)
class Model:
    """A named transformation with its data tests.

    ``inputs`` names upstream models or input tables, and ``build`` takes their DataFrames in that order.
    Marts are materialized as tables; all other models are views that are computed on demand.

    Attributes:
        columns: column descriptions, keyed by column name.
        view: the staging view that defines this model, if any.
        versions: for a staging model, the function that parses raw rows into typed record versions.
        is_local: whether each row depends only on input rows in the same partition, and retains the
            partition columns and the first input's key columns. Such models are updated per partition.
        keeps_input: whether it also retains all rows and columns of its single input, so that the
            input does not need to be materialized.
        key: the unique key columns, if they differ from those of the first input.
    """

    name: str
    description: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    checks: tuple[Check, ...] = ()
    columns: Mapping[str, str] = field(default_factory=dict)
    view: StagingView | None = None
    versions: Callable[[DataFrame], DataFrame] | None = None
    is_local: bool = False
    keeps_input: bool = False
    key: tuple[str, ...] = ()

    @property
    def raw_table(self) -> tuple[str, str] | None:
        """The (source, entity) pair that a staging model reads from the raw records; None for other models."""
        return self.view and (self.view.source, self.view.entity)

    @property
    def is_mart(self) -> bool:
        return self.name.startswith("mart_")

    @property
    def grain(self) -> Unique:
        """The uniqueness check on the model's declared grain."""
        return self.checks_of(Unique)[0]

    def checks_of(self, check_type: type) -> list:
        return [check for check in self.checks if isinstance(check, check_type)]


class Catalog(dict[str, Model]):
    """Models keyed by name. Each model must be declared after its dependencies."""

    def __init__(self, models: Iterable[Model]):
        super().__init__()
        for model in models:
            if model.name in self or any(
                model.name in existing.inputs for existing in self.values()
            ):
                raise ConfigurationError(
                    f"{model.name} is declared twice, or after its readers"
                )
            self[model.name] = model

    @property
    def marts(self) -> list[str]:
        return [name for name, model in self.items() if model.is_mart]

    def select(self, selectors: Iterable[str]) -> list[Model]:
        """Return the models that match the selectors, in dependency order.

        ``name`` selects one model; ``name+`` selects a model or input table and everything downstream of it.
        """
        known_names = {
            *self,
            *(name for model in self.values() for name in model.inputs),
        }
        selected, with_descendants = set(), set()
        for selector in selectors:
            name = selector.removesuffix("+")
            if name not in known_names:
                raise ConfigurationError(f"unknown model {name!r}")
            (with_descendants if selector.endswith("+") else selected).add(name)
        for model in self.values():
            if with_descendants.intersection(model.inputs):
                with_descendants.add(model.name)
        return [
            model for name, model in self.items() if name in selected | with_descendants
        ]

    def ancestors(self, name: str) -> set[str]:
        """Return the names of all models and input tables upstream of a model."""
        parents = self[name].inputs if name in self else ()
        return {
            *parents,
            *(ancestor for parent in parents for ancestor in self.ancestors(parent)),
        }

    def with_ancestors(self, models: Iterable[Model]) -> list[Model]:
        """Return the given models and all their upstream models, in dependency order."""
        required = {
            name
            for model in models
            for name in (model.name, *self.ancestors(model.name))
        }
        return [model for name, model in self.items() if name in required]

    def in_waves(self, names: Sequence[str]) -> Iterator[list[str]]:
        """Yield groups of model names that can be built in parallel once all earlier groups are built."""
        while names:
            ready = [name for name in names if self.ancestors(name).isdisjoint(names)]
            yield ready
            names = [name for name in names if name not in ready]

    def raw_tables(self, models: Iterable[Model]) -> list[tuple[str, str]] | None:
        """Return the (source, entity) pairs that the models depend on, or None if they may read any raw table."""
        tables = {
            model.raw_table
            for model in self.with_ancestors(models)
            if "raw_records" in model.inputs
        }
        return None if None in tables else sorted(tables)

    def period(self, name: str) -> str:
        """Return the SQL expression for a model's time partition. Partitions can be rebuilt independently."""
        if (model := self.get(name)) is None:
            return WHOLE
        periods = (
            {model.view.period}
            if model.view
            else set(map(self.period, model.inputs if model.is_local else ()))
        )
        return periods.pop() if len(periods) == 1 else WHOLE

    def key(self, name: str) -> tuple[str, ...]:
        """Return a model's unique key columns, or an empty tuple if its build can produce duplicates."""
        if (model := self.get(name)) is None:
            return ()
        if model.view:
            return () if model.view.keeps_versions else model.view.grain
        return model.key or (self.key(model.inputs[0]) if model.is_local else ())

    def holder(self, name: str) -> str:
        """Return the table that stores a model's rows: its own, or for a staging view, a mart that retains them."""
        backing_marts = (
            mart
            for mart in self.marts
            if self[mart].keeps_input and self[mart].inputs == (name,)
        )
        return next(backing_marts, name) if name in self and self[name].view else name

    def used_twice(self, names: Iterable[str], built: Container[str]) -> list[str]:
        """Return the models that would be computed more than once when evaluating ``names``, in dependency order."""
        ref_counts = Counter(names)
        for name, model in reversed(self.items()):
            if ref_counts[name] and name not in built:
                ref_counts.update(model.inputs)
        return [name for name in self if ref_counts[name] > 1 and name not in built]

    def evaluate(self, name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return a model's lazy DataFrame. ``tables`` contains the input tables and any models already built."""
        if name in self and name not in tables:
            return self[name].build(
                *(self.evaluate(input_name, tables) for input_name in self[name].inputs)
            )
        try:
            return tables[name]
        except KeyError:
            raise ConfigurationError(f"the input table {name} was not given") from None
