"""Automatic discovery of queries and commands, avoiding a manually maintained registry."""

import inspect
from collections.abc import Callable
from types import ModuleType


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the modules' public functions by name, in definition order, excluding imports."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and inspect.getmodule(member) is module
        if not name.startswith("_")
    }
