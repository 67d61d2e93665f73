"""Leading eigenvectors of a symmetric matrix that is only known through its products with vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

#: Residuals, in parts of the largest eigenvalue, at which an eigenvector of up to 64 numbers is as good as
#: double precision allows. Rounding grows with the square root of the length.
PRECISION = 1e-14


def minres(product: Product, shifts: np.ndarray, project: Product, right: np.ndarray, steps: int = 4, enough: float = 0.1) -> np.ndarray:
    """Approximate solutions of ``project((M - shift) x) = right``, one column each, by minimal residuals.

    All columns share each product, so their number doesn't change how often the matrix is used.
    """
    size = np.linalg.norm(right, axis=0)
    nonzero = lambda lengths: np.where(lengths == 0, 1.0, lengths)
    found, older, old_direction, direction = (np.zeros_like(right) for _ in range(4))
    current, coupling, left = right / nonzero(size), np.zeros_like(size), size.copy()
    cosine, sine, old_cosine, old_sine = np.ones_like(size), np.zeros_like(size), np.ones_like(size), np.zeros_like(size)
    for _ in range(steps):
        image = project(product(current) - shifts * current)
        diagonal = (current * image).sum(0)
        image -= diagonal * current + coupling * older
        following = np.linalg.norm(image, axis=0)
        # Two earlier rotations and a new one keep the tridiagonal system triangular.
        upper = cosine * old_cosine * coupling + sine * diagonal
        pivot = cosine * diagonal - sine * old_cosine * coupling
        length = nonzero(np.hypot(pivot, following))
        old_direction, direction = direction, (current - upper * direction - old_sine * coupling * old_direction) / length
        old_cosine, old_sine, cosine, sine = cosine, sine, pivot / length, following / length
        found += cosine * left * direction
        left = -sine * left
        older, current, coupling = current, image / nonzero(following), following
        if (np.abs(left) <= enough * size).all():
            break
    return found


def _added(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """What ``vectors`` add to an orthonormal ``basis``, orthonormal too; nothing for those within it."""
    new = basis[:, :0]
    for vector in vectors.T:
        size = np.linalg.norm(vector)
        for _ in range(2):
            for known in (basis, new):
                vector = vector - known @ (known.T @ vector)
        if np.linalg.norm(vector) > 1e-10 * size:
            new = np.c_[new, vector / np.linalg.norm(vector)]
    return new


def leading_eigenvectors(product: Product, dimension: int, count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns (Jacobi-Davidson).

    A subspace grows by solutions of the correction equation of every vector
    that is still inexact. The best vectors in it are locked, largest first, once
    their residuals reach :data:`PRECISION`. Each call of ``product`` multiplies a block of vectors.
    """
    count = min(count, dimension)
    width = min(dimension, count + 2)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimension, width)))[0]
    images, locked, values = product(basis), np.zeros((dimension, 0)), np.zeros(0)
    precision = PRECISION * max(1.0, (dimension / 64) ** 0.5)
    for _ in range(1000):
        inner = basis.T @ images
        ritz, turns = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turns = ritz[::-1], turns[:, ::-1]
        if basis.shape[1] > 6 * width:
            ritz, turns = ritz[:2 * width], turns[:, :2 * width]
        basis, images, wanted = basis @ turns, images @ turns, count - len(values)
        residuals = images[:, :wanted] - basis[:, :wanted] * ritz[:wanted]
        residuals -= locked @ (locked.T @ residuals)
        exact = np.linalg.norm(residuals, axis=0) <= precision * max(ritz[0], *values, 0.0)
        done = wanted if exact.all() else int(np.argmin(exact))
        locked, values = np.c_[locked, basis[:, :done]], np.append(values, ritz[:done])
        basis, images, ritz, residuals = basis[:, done:], images[:, done:], ritz[done:], residuals[:, done:]
        if len(values) == count:
            break
        near = np.c_[locked, basis[:, :residuals.shape[1]]]
        project = lambda vectors: vectors - near @ (near.T @ vectors)
        corrections = minres(product, ritz[:residuals.shape[1]], project, project(-residuals))
        new = _added(np.c_[locked, basis], corrections)
        if not new.shape[1]:  # the subspace holds all that the matrix can add
            locked, values = np.c_[locked, basis[:, :count - len(values)]], np.append(values, ritz[:count - len(values)])
            break
        basis, images = np.c_[basis, new], np.c_[images, product(new)]
    else:
        raise ArithmeticError("the eigenvectors did not converge")
    order = np.argsort(-values, kind="stable")
    return values[order], locked[:, order]
